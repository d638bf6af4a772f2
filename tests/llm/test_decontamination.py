import pytest

from tests.helpers import create_df
from tests.llm.brute_force import compute_contamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    create_numbered_documents,
    create_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tonewire.llm.decontamination import find_contamination


def create_benchmark(spark, *items):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", *items)
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    items = [
        (10, generate_text(1, 20).upper()),
        (9, generate_text(1, 14)),
        (9, generate_text(1, 14)),
        (3, "ha, ha"),
    ]
    items += [(None, "one"), (4, None), (5, "?!"), (6, generate_text(4, 13))]
    result = find_contamination(
        create_edge_case_documents(spark), create_benchmark(spark, *items)
    )
    ids, texts = zip(*EDGE_CASE_ROWS)
    expected = [
        (doc_id, *stats)
        for doc_id, stats in zip(ids, compute_contamination(texts, items))
    ]
    assert_rows(result, "doc_id n_words n_hit item_ids contaminated", expected)


def test_spans_are_offsets_into_original_text(spark):
    items = create_df(
        spark, "item_id string, q string, a string", ("q1", "what is été", "warm")
    )
    text = "😀 日本 -- WHAT...is\n  été? Lukewarm; warm!"
    (row,) = find_contamination(
        create_numbered_documents(spark, text), items, fields=("q", "a")
    ).collect()
    assert [text[start:stop] for start, stop in row.spans] == [
        "WHAT...is\n  été",
        "warm",
    ]
    assert (row.n_words, row.n_hit, row.item_ids) == (7, 4, ["q1"])


def test_flags_contamination_at_five_percent_overlap(spark):
    docs = create_numbered_documents(
        spark, "hit" + " other" * 19, "hit" + " other" * 20
    )
    result = find_contamination(docs, create_benchmark(spark, (1, "hit")))
    assert_rows(result, "doc_id contaminated", [(0, True), (1, False)])


def test_empty_inputs(spark):
    assert (
        find_contamination(
            create_numbered_documents(spark), create_benchmark(spark, (1, "a"))
        ).collect()
        == []
    )
    assert_rows(
        find_contamination(
            create_numbered_documents(spark, "a"), create_benchmark(spark)
        ),
        "n_hit",
        [(0,)],
    )


def test_rejects_oversized_benchmark(spark):
    with pytest.raises(ValueError, match="limit"):
        find_contamination(
            create_numbered_documents(spark),
            create_benchmark(spark, (1, "abc")),
            max_benchmark_bytes=2,
        )
