import random

import pytest
import tiktoken

from tests.helpers import get_executed_plan, create_df
from tests.llm.brute_force import tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    create_numbered_documents,
    create_edge_case_documents,
)
from tonewire.llm import bpe
from tonewire.llm.queries import VOCABULARY_FILE

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(VOCABULARY_FILE)


def test_edge_cases_match_tiktoken_and_round_trip(spark, vocabulary):
    encoded = bpe.encode(create_edge_case_documents(spark), vocabulary, round_trip=True)
    expected = [
        (
            doc_id,
            ids := tokenizer().encode_ordinary(text or ""),
            len(ids),
            (text or "").encode(),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(encoded, "doc_id token_ids n_tokens decoded", expected)


def test_encodes_whitespace_and_long_words(spark, vocabulary):
    rng = random.Random(1)
    texts = ["".join(rng.choices(" \n\t \u0085　's1é©ß.字", k=60)) for _ in range(300)]
    texts += [
        "".join(rng.choices("etaoinsh", k=20_000)),
        "a" * 50_001,
        "x" + "ab" * 9_000,
    ]
    texts += [
        " " * 3_001 + "x",
        "-" * 7_777,
        "漢字" * 2_000,
        "0" * 999,
        "<|endoftext|>",
    ]
    encoded = bpe.encode(create_numbered_documents(spark, *texts), vocabulary)
    assert_rows(
        encoded, "doc_id token_ids", enumerate(map(tokenizer().encode_ordinary, texts))
    )


def test_supports_custom_ranks_and_split_pattern(spark):
    rng = random.Random(2)
    pattern = r"(a|b)[ab ]*|\s+"
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(70)
    )
    ranks = SINGLE_BYTES | {token: 256 + rank for rank, token in enumerate(tokens)}
    texts = [
        "".join(rng.choices("aaaabbb ", k=rng.choice([3, 5, 9, 700])))
        for _ in range(120)
    ]
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = bpe.encode(
        create_numbered_documents(spark, *texts),
        bpe.Vocabulary.from_ranks(ranks, pattern),
    )
    assert_rows(
        encoded, "doc_id token_ids", enumerate(map(reference.encode_ordinary, texts))
    )


def test_decodes_packed_ids(spark, vocabulary):
    packed = bpe.encode(
        create_numbered_documents(spark, "Grüße, world", None), vocabulary, packed=True
    )
    expected = [(0, "Grüße, world".encode()), (1, b"")]
    assert_rows(bpe.decode(packed, vocabulary), "doc_id decoded", expected)


def test_unknown_ids_decode_to_replacement_character(spark, vocabulary):
    (token_id,) = tokenizer().encode_ordinary("a")
    input_df = create_df(
        spark, "token_ids array<int>", ([token_id, 10**9, None, token_id],), (None,)
    )
    assert_rows(
        bpe.decode(input_df, vocabulary), "decoded", [("a��a".encode(),), (b"",)]
    )


def test_encode_handles_empty_input_and_uses_single_udf_without_shuffle(
    spark, vocabulary
):
    assert bpe.encode(create_numbered_documents(spark), vocabulary).collect() == []
    encoded = bpe.encode(create_df(spark, "text string", ("a",)), vocabulary)
    plan = get_executed_plan(encoded.filter("n_tokens > 0"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="single bytes"):
        bpe.Vocabulary.from_ranks({b"a": 0})
