from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import collect_column, create_df
from tests.llm.brute_force import tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    create_numbered_documents,
    create_edge_case_documents,
    generate_text,
)

FOOTER = "Subscribe to our letter for more of this."
QUESTION = generate_text(100, 24).replace("\n", " ")


@pytest.fixture(scope="module")
def table_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark = create_df(spark, "item_id long, text string", (1, QUESTION), (2, "one"))
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_chains_stages_end_to_end(spark, table_dir):
    clean = [generate_text(seed) for seed in range(30)]
    with_footer = f"{generate_text(30)}\n{FOOTER}"
    with_similar_footer = f"{generate_text(31)}\n{FOOTER.replace('.', '!')}"
    rewrapped = clean[1].replace("\n", " ")
    dropped = [
        "too short",
        generate_text(32).upper(),
        clean[0],
        rewrapped,
        f"{generate_text(33)}\n{QUESTION}",
    ]
    docs = create_numbered_documents(
        spark, *clean, with_footer, with_similar_footer, *dropped
    )
    docs.write.parquet(f"{table_dir}/documents.parquet")
    expected_token_ids = map(
        tokenizer().encode_ordinary, [*clean, with_footer, generate_text(31)]
    )
    expected = [(doc_id, ids, True) for doc_id, ids in enumerate(expected_token_ids)]
    corpus_pipeline.main([table_dir, f"{table_dir}/tokens"])
    assert_rows(
        spark.read.parquet(f"{table_dir}/tokens"), "doc_id token_ids lossless", expected
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [2, 3, 4, 5, 6, 8, None]),
        ("line_dedup", [7, 7, None]),
        ("simhash_near_dedup", [3, 4, 7, None, None]),
        ("benchmark_decontamination", [5]),
        ("byte_bpe", []),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, table_dir, name, dropped):
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, create_edge_case_documents(spark), table_dir)
    assert Counter(collect_column(result) + dropped) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert (
        name == "byte_bpe" or result.dtypes == create_numbered_documents(spark).dtypes
    )
    assert stage(spark, create_numbered_documents(spark), table_dir).collect() == []
