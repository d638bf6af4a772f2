import heapq
import random
import tracemalloc
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    sort_in_corpus_order,
    create_numbered_documents,
    create_edge_case_documents,
    generate_text,
)
from tonewire.llm import induced_sort, substrings
from tonewire.llm.frames import ROW_KEY
from tonewire.llm.spill import DiskPriorityQueue, SpillFolder
from tonewire.llm.substrings import ShardingConfig, remove_repeated_substrings


def assert_matches_brute_force(result, rows, window=100):
    ids, texts = zip(*sort_in_corpus_order(rows))
    expected = [
        (
            doc_id,
            spans,
            kept_bytes,
            size := len((text or "").encode()),
            size - len(kept_bytes),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            ids, texts, remove_duplicate_substrings(texts, window)
        )
    ]
    assert_rows(result, "doc_id spans kept_bytes n_bytes n_removed", expected)


def test_edge_case_rows_match_brute_force(spark):
    assert_matches_brute_force(
        remove_repeated_substrings(create_edge_case_documents(spark)), EDGE_CASE_ROWS
    )


def test_empty_table(spark):
    assert remove_repeated_substrings(create_numbered_documents(spark)).collect() == []


def test_match_boundaries_and_skewed_routes(spark):
    rng = random.Random(1)
    base = "".join(random.Random(0).choices("abcdefghij", k=200))

    def generate_noise():
        return "".join(rng.choices("xy", k=rng.randint(0, 14)))

    texts = [base[:24], base[24:48], base[12:36], f"<{base[:23]}>", f"<{base[:24]}>"]
    texts += [base[60:83] + "é", base[60:83] + "è", "q" * 24, "r" * 25, "st" * 40]
    texts += [
        f"{generate_noise()}{base[100:120]}{generate_noise()}" for _ in range(300)
    ]
    sharding = ShardingConfig(
        8, crowded_route=40, shard_bytes=500, queue_bytes=1024, array_bytes=1024
    )
    result = remove_repeated_substrings(
        create_numbered_documents(spark, *texts), 24, sharding
    )
    assert_matches_brute_force(result, enumerate(texts), 24)


def test_very_long_periodic_texts(spark):
    texts = ["a" * 3_000_000, "a" * 100, "a" * 100, "wörd " * 300_000 + "end"]
    result = remove_repeated_substrings(create_numbered_documents(spark, *texts))
    expected = [(0, b"a"), (1, b""), (2, b""), (3, "wörd end".encode())]
    assert_rows(result, "doc_id kept_bytes", expected)


def test_suffix_sort_skips_passages_without_candidate_matches(tmp_path, monkeypatch):
    rng, sort_input = random.Random(2), bytearray()
    first, unique, shared, cross_batch, last = (rng.randbytes(150) for _ in range(5))
    passages_by_route = (
        [first],
        [unique],
        [shared, b"<" + shared],
        [b"ab" * 70],
        [cross_batch, cross_batch + b">"],
        [last],
    )
    passages = [
        (route, passage)
        for route, group in enumerate(passages_by_route)
        for passage in group
    ]
    input_batch = pa.RecordBatch.from_pylist(
        [
            dict.fromkeys(ROW_KEY, row_id)
            | {"start": 0, "route": route, "passage": passage}
            for row_id, (route, passage) in enumerate(passages)
        ]
    )

    def sort_suffixes_spy(chunks, *args):
        chunks = list(chunks)
        sort_input.extend(b"".join(chunks))
        return induced_sort.sort_suffixes(chunks, *args)

    monkeypatch.setattr(substrings, "sort_suffixes", sort_suffixes_spy)
    output_batches = substrings._process_shards(
        tmp_path.as_uri(), 100, ShardingConfig(), [input_batch[:6], input_batch[6:]]
    )
    spans = [
        tuple(span.values())[1:]
        for batch in output_batches
        for span in batch.to_pylist()
    ]
    assert spans == [(3, 1, 151), (4, 2, 140), (6, 0, 150)]
    assert shared in sort_input and unique not in sort_input


def test_rejects_window_shorter_than_anchor(spark):
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_substrings(create_numbered_documents(spark), 7)


@pytest.mark.parametrize("seed", range(40))
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, monkeypatch, seed):
    monkeypatch.setattr(induced_sort, "_SCAN", 64)
    rng = random.Random(seed)
    size = rng.choice([0, 1, 2, 30, 300, 900])
    max_lcp = rng.choice([1, 10, 300])
    alphabet = rng.choice([b"a", b"ab", b"abc\0\xff"])
    pattern = bytes(rng.choices(alphabet, k=rng.choice([3, 20, 900])))
    text = bytes(
        byte if rng.random() > 0.01 else 98 for byte in (pattern * size)[:size]
    )
    with SpillFolder(tmp_path.as_uri(), queue_bytes=512, array_bytes=512) as folder:
        blocks = induced_sort.sort_suffixes(
            [np.frombuffer(text, np.uint8)], folder, max_lcp
        )
        actual = [pair for positions, lcps in blocks for pair in zip(positions, lcps)]
    suffix_array = sorted(range(size), key=lambda pos: text[pos:], reverse=True)
    lcp_array = [
        len(commonprefix([text[a:][:max_lcp], text[b:]]))
        for a, b in pairwise([size, *suffix_array])
    ]
    assert actual == list(zip(suffix_array, lcp_array))
    assert not any(tmp_path.iterdir())


def test_shard_sort_peak_memory_is_well_below_total_suffix_tuple_size(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(induced_sort, "_SCAN", 2**10)
    text = np.frombuffer(generate_text(1, 20_000).encode(), np.uint8)
    with SpillFolder(tmp_path.as_uri(), queue_bytes=2**16, array_bytes=2**16) as folder:
        tracemalloc.start()
        blocks = induced_sort.sort_suffixes(np.array_split(text, 100), folder, 100)
        suffix_count = sum(len(positions) for positions, _ in blocks)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert suffix_count == len(text) and peak_bytes < 16 * len(text) / 3


def test_queue_pops_in_order_after_spilling_to_disk(tmp_path):
    keys, heap = np.random.default_rng(1).permutation(5_000), []
    with SpillFolder(tmp_path.as_uri(), queue_bytes=2_048) as folder:
        queue = DiskPriorityQueue(folder)
        for key_batch in np.split(keys, 50):
            queue.push(np.column_stack([key_batch, -key_batch]))
            heap = sorted(heap + key_batch.tolist())
            popped = queue.peek(30).tolist()
            queue.pop(len(popped))
            assert popped and popped == [
                [key := heapq.heappop(heap), -key] for _ in popped
            ]
        assert len(list(tmp_path.glob("*/*"))) > 10
