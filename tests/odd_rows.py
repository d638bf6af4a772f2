"""Synthetic test rows covering the edge cases that the table schemas allow."""

import shutil
from datetime import datetime
from itertools import count, cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tonewire.sources.tables import SCHEMAS

TEXTS = [
    None,
    "",
    "   ",
    "null",
    "?!",
    "the and of",
    "ha ha ha",
    "Not, GOOD",
    "One-of-a-kind Café İstanbul \u212aelvin",
    'say "hi", \\ back\\',
    '"',
    "\\",
    "tab\there",
    "two\nlines",
    "carriage\rreturn and\r\nboth\r",
    "#hash 😀 ζορφα",
    "nul\0inside",
    " love it so much ",
    " love it so much ",
    "good bad " * 3000,
]
NUMBERS = [
    *["0", "1", " 1 ", "1.", "+1", "-0", "1e0", "10E-1", ".0", "2", "-1", "0.5"],
    *["1e999", "NaN", "Infinity", "1d", "0x1", "1\n", "\t1", "١", "", None, "pos"],
]
TIMES = [
    *[
        "2024-03-10 02:30:00",
        "2024-03-11 01:59:59",
        "2024-03-11 02:00:00",
        "2024-02-29 23:59:59",
    ],
    *[
        "2023-02-29 10:00:00",
        "2024-02-23 24:00:00",
        "2024-02-23 13:00:60",
        "2024-2-3 04:05:06",
    ],
    *["2024-02-23 13", "2024-02-23T13:00:00", " 2024-02-23 13:00:00", "", None],
]
COUNTS = [
    "1",
    " 7 ",
    "+3",
    "-2",
    "007",
    "0",
    "2147483647",
    "2147483648",
    "1.0",
    "x",
    "",
    None,
]
WORDS = [
    "word",
    "Word",
    " word",
    "",
    None,
    "null",
    "a\tb",
    "a\nb",
    '"',
    "é",
    "😀",
    "\ufffd",
    "#",
]

# In some time zones, DST makes the first timestamp nonexistent and the second ambiguous.
RECEIVED = [
    datetime(2024, 3, 10, 2, 30, 0, 999_999),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 3, 11, 23, 59, 59, 999_999),
]

LINES = [
    *[
        "ItemID,Sentiment,SentimentText",
        "",
        "  ",
        "1,1",
        "1,1,a,b",
        ",,",
        '"","",""',
        "1,x,bad",
    ],
    *[
        '1,1,"cut off, here',
        '1,0,"',
        '1,0,"ends in \\',
        '1,"1","a \\"b\\" \\\\ \\c"',
        '1,1,12" x',
    ],
    *[
        " 1, 0 , spaced ",
        "1,1.0,same",
        "1,1.0,same",
        '"1,2",0,"quoted id"',
        "itemid,1,text",
    ],
]

LARGE_RUN_ID = 2**40


def _build_edge_case_rows() -> dict[str, list[tuple]]:
    ids = count(2**50)
    models = ["RF", "LR", "ANN", "ANN"]
    predictions = list(zip(cycle(models), cycle(TIMES), cycle(TEXTS), NUMBERS * 5))
    return {
        "feed_messages": [
            *[
                (next(ids), 40 + (text is None), ts, text)
                for text in TEXTS
                for ts in RECEIVED
            ],
            (next(ids), 2**33, datetime(2024, 3, 9, 12), "the ?"),
        ],
        "train_lines": [(next(ids), "no header.csv", line) for line in reversed(LINES)],
        "train_messages": [
            (None, label, text) for label, text in zip(NUMBERS * 3, cycle(TEXTS))
        ],
        "word_log": [
            (LARGE_RUN_ID, 0, word, raw_count)
            for word in WORDS
            for raw_count in COUNTS * 2
        ],
        "prediction_log": [
            (LARGE_RUN_ID, i % 3, *row) for i, row in enumerate(predictions)
        ],
        "classified_messages": [
            *[
                (next(ids), *row, label)
                for row, label in zip(predictions, cycle(NUMBERS[:-1]))
            ],
            (next(ids), "never right", None, "good", "1", "0"),
        ],
        "failed_lines": [
            *[
                (next(ids), LARGE_RUN_ID, 0, f"{text},{ts}")
                for text in TEXTS
                for ts in TIMES[2:6]
            ],
            *[
                (next(ids), LARGE_RUN_ID, 1, line)
                for line in ("", ",", TIMES[0], f",{TIMES[0]}")
            ],
        ],
    }


def write_tables(source_dir: str, target_dir: Path) -> str:
    """Copy tables from ``source_dir`` to ``target_dir``, adding edge-case rows as a second file."""
    edge_case_rows = _build_edge_case_rows()
    for name in SCHEMAS:
        source = f"{source_dir}/{name}.parquet"
        target = target_dir / f"{name}.parquet"
        target.mkdir()
        shutil.copyfile(source, target / "part-0.parquet")
        if name in edge_case_rows:
            schema = pq.read_schema(source)
            rows = [
                dict(zip(schema.names, row, strict=True))
                for row in edge_case_rows[name]
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), target / "part-1.parquet"
            )
    return str(target_dir)
