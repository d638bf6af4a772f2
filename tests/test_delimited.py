from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_counts, collect_column, list_part_files, rows, create_df
from tests.odd_rows import TEXTS
from tonewire.functions.fields import split_fields
from tonewire.sources import labelled
from tonewire.sources.delimited import (
    HEADED_TSV,
    PLAIN_CSV,
    parse_records,
    read_records,
)

# Synthetic test data with intentionally malformed lines.
TRAINING_CSV = """ItemID,Sentiment,SentimentText
1,1,good phone
2,0,"bad, very bad"
3,1,extra,field
4,0

5,x,bad label
6,1,
"""


def generate_all_strings(alphabet, max_length):
    return [
        "".join(p) for n in range(max_length + 1) for p in product(alphabet, repeat=n)
    ]


def split_fields_reference(line):
    """Parse a CSV line character by character; return None if a field has text after its closing quote."""
    fields, pos = [], 0
    while pos <= len(line):
        value = ""
        if line.startswith('"', pos):
            pos += 1
            while pos < len(line) and line[pos] != '"':
                pos += line.startswith(('\\"', "\\\\"), pos)
                value, pos = value + line[pos], pos + 1
            pos = min(pos + 1, len(line))
            if line[pos : pos + 1] not in ("", ","):
                return None
        while pos < len(line) and line[pos] != ",":
            value, pos = value + line[pos], pos + 1
        fields.append(value or None)
        pos += 1
    return tuple(fields)


def test_parser_matches_reference_on_all_short_lines(spark):
    expected = {
        line: split_fields_reference(line) for line in generate_all_strings('a"\\, ', 6)
    }
    lines_df = create_df(
        spark, "line string", *[(line,) for line in expected if expected[line]]
    )
    assert row_counts(parse_records(lines_df, ["x", "y", "z"])) == Counter(
        fields for fields in expected.values() if fields and len(fields) == 3
    )


def test_long_quoted_field_is_not_truncated(spark):
    lines_df = create_df(spark, "line string", ('1,"' + 'a\\", ' * 100_000 + '"',))
    assert rows(parse_records(lines_df, ["id", "text"])) == [("1", 'a", ' * 100_000)]


def test_malformed_lines_are_dropped_regardless_of_column_pruning(spark, tmp_path):
    (tmp_path / "train.csv").write_text(TRAINING_CSV)
    records_df = read_records(spark, str(tmp_path / "train.csv"), header=True)
    assert records_df.columns == list(labelled.TRAINING_FIELDS)
    assert collect_column(records_df.select("ItemID")) == ["1", "2", "5", "6"]
    assert records_df.count() == 4


@pytest.mark.parametrize("sep", ["\t", "|", ";", "^"])
def test_reads_headerless_files_with_custom_separator(spark, tmp_path, sep):
    (tmp_path / "a.txt").write_text(f'x,y{sep}"1{sep}2"\r\n')
    (tmp_path / "b.txt").write_text(f"z{sep}\n")
    records_df = read_records(spark, str(tmp_path), sep=sep)
    assert records_df.columns == ["_c0", "_c1"]
    assert set(rows(records_df)) == {("x,y", f"1{sep}2"), ("z", None)}


@pytest.mark.parametrize("sep", ["", "::", '"', "\\"])
def test_rejects_invalid_separator(sep):
    with pytest.raises(ValueError, match="separator"):
        split_fields("line", sep)


def test_headerless_training_file_keeps_all_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(TRAINING_CSV)
    (tmp_path / "b.csv").write_text("7,0,first line\n" * 100)
    result = labelled.read_training_files(spark, str(tmp_path))
    assert set(rows(result)) == {
        ("good phone", 1.0),
        ("bad, very bad", 0.0),
        ("bad label", None),
        ("", 1.0),
        ("first line", 0.0),
    }


def test_training_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\ufeff"SentimentText",Source,Sentiment\nfine,web,1\n'
    )
    assert rows(labelled.read_training_files(spark, str(tmp_path))) == [("fine", 1.0)]


def test_reads_labelled_predictions_with_different_schemas(spark, tmp_path):
    (tmp_path / "a.csv").write_text('label,sentences,prediction\n1,"two\nlines",0.0\n')
    (tmp_path / "b.csv").write_bytes(b"prediction,label\r\n1.0,1\r\n")
    paths = {name: str(tmp_path / f"{name}.csv") for name in "ab"}
    result = labelled.read_labelled_predictions(spark, paths)
    assert set(rows(result)) == {("a", "1", "0.0"), ("b", "1", "1.0")}


def test_large_labelled_file_is_split_across_partitions(spark, tmp_path, set_option):
    set_option("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "a.csv").write_text(
        "sentences,prediction,label\n" + '"a, \\"b",1.0,1\n' * 1000
    )
    result = labelled.read_labelled_predictions(spark, {"a": str(tmp_path / "a.csv")})
    assert row_counts(result) == {("a", "1", "1.0"): 1000}
    assert result.selectExpr("spark_partition_id()").distinct().count() > 4


@pytest.mark.parametrize("dialect", [PLAIN_CSV, HEADED_TSV])
def test_arbitrary_text_round_trips(spark, tmp_path, dialect):
    texts = [*TEXTS, *generate_all_strings('a"\\,\t\n\r #', 3)]
    input_rows = [
        row for text in texts for row in ((text, text), (None, text), (text, None))
    ]
    dialect.write(
        create_df(spark, "a string, b string", *input_rows).repartition(3),
        str(tmp_path),
    )
    result = dialect.read(spark, str(tmp_path), "a string, b string")
    assert row_counts(result) == Counter((a or None, b or None) for a, b in input_rows)


def test_save_modes(spark, tmp_path):
    input_df = create_df(spark, "id long, text string", (2**40, "null"), (None, "x"))
    for mode in ("overwrite", "overwrite", "append", "ignore"):
        HEADED_TSV.write(input_df, str(tmp_path), mode)
    result = HEADED_TSV.read(spark, str(tmp_path), "id long, text string")
    assert row_counts(result) == {(2**40, "null"): 2, (None, "x"): 2}


@pytest.mark.parametrize("small", [True, False])
def test_export_overwrites_output_with_single_sorted_file(
    spark, tmp_path, set_option, small
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_option("spark.sql.shuffle.partitions", "13")
    for num_rows in (500, 300):
        shuffled_df = spark.range(num_rows).repartition(5)
        HEADED_TSV.export_sorted(
            shuffled_df, str(tmp_path), [F.desc("id")], small=small
        )
    (file,) = list_part_files(tmp_path)
    assert file.read_text().split() == ["id", *map(str, reversed(range(300)))]
    numbered_df = HEADED_TSV.read_numbered(spark, str(tmp_path), "id long")
    assert rows(numbered_df) == list(enumerate(reversed(range(300)), start=1))


def test_multi_file_export_is_sorted_in_file_name_order(spark, tmp_path):
    PLAIN_CSV.export_sorted(
        spark.range(300).repartition(5), str(tmp_path), ["id"], files=3
    )
    files = list_part_files(tmp_path)
    assert len(files) == 3
    assert "".join(file.read_text() for file in files).split() == list(
        map(str, range(300))
    )
    with pytest.raises(ValueError, match="more than one file"):
        PLAIN_CSV.read_numbered(spark, str(tmp_path), "id long")
