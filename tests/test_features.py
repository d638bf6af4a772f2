import numpy as np
import pytest
from pytest import approx

from tests.helpers import (
    STOP_WORDS,
    FileStreamSource,
    bigrams_of,
    messages,
    get_executed_plan,
    rows,
    create_df,
    words_of,
)
from tests.odd_rows import TEXTS
from tonewire.columns import FEATURES
from tonewire.learning.embedding import BROADCAST_LIMIT_SETTING, Embedding
from tonewire.learning.features import Ranges, TextFeatures, feature_vector

VECTORS = {
    "good": [1.0, 2.0, 4.0],
    "ha": [-1.0, 0.5, 0.25],
    "the": [9.0, 9.0, 9.0],
    "not good": [1.0, 2.0, 3.0, 4.0, 5.0, 6.0],
    "ha ha": [0.1, 0.2, 0.3, 0.4, 0.5, 0.6],
    "ha not": [7.0] * 6,
}
FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


@pytest.fixture(params=[True, False], ids=["broadcast", "joined"])
def embedding_of(spark, set_option, request):
    if not request.param:
        set_option(BROADCAST_LIMIT_SETTING, "-1")

    def build_embedding(vectors):
        vectors_df = create_df(
            spark, "term string, vector array<double>", *vectors.items()
        )
        embedding = Embedding(vectors_df, STOP_WORDS)
        assert embedding.is_small == request.param
        return embedding

    return build_embedding


def mean_vector(terms, dimensions):
    zero_vector = [0.0] * dimensions
    return list(
        np.mean(
            [VECTORS.get(term, zero_vector) for term in terms] or [zero_vector], axis=0
        )
    )


def test_embedding_averages_known_and_unknown_terms(spark, set_option, embedding_of):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    result = embedding_of(VECTORS).transform(messages(spark, *TEXTS))
    assert result.columns == ["message_id", "sentences", *FEATURES]
    assert [list(row[2:]) for row in sorted(rows(result))] == [
        approx(mean_vector(words_of(text), 3) + mean_vector(bigrams_of(text), 6))
        for text in TEXTS
    ]


def test_duplicate_rows_are_preserved_and_empty_vocabulary_yields_zeros(
    spark, embedding_of
):
    result = embedding_of({}).transform(
        create_df(spark, "sentences string", ("a b",), ("a b",))
    )
    assert rows(result) == [("a b", *[0.0] * 9)] * 2


def test_vocabulary_coverage(spark, embedding_of):
    feed_df = messages(spark, "not good", "new new good", "new old", "the", None)
    coverage_df = embedding_of(VECTORS).coverage(feed_df)
    assert sorted(rows(coverage_df)) == [("bigram", 4, 3, 3, 4), ("word", 6, 4, 2, 3)]


def test_large_vocabulary_is_never_broadcast(spark, small_dir, set_option):
    set_option(BROADCAST_LIMIT_SETTING, "1000")
    embedding = Embedding(
        spark.read.parquet(f"{small_dir}/saved_vectors.parquet"), STOP_WORDS
    )
    feed_df = spark.read.parquet(f"{small_dir}/feed_messages.parquet")
    for result in (embedding.transform(feed_df), embedding.coverage(feed_df)):
        assert "Broadcast" not in get_executed_plan(
            result
        ) and "ArrowEvalPython" not in get_executed_plan(result)


def test_vector_lookups_are_batched_in_byte_limited_chunks(
    spark, small_dir, set_option, monkeypatch, saved_models
):
    feed_df = spark.read.parquet(f"{small_dir}/feed_messages.parquet").repartition(2)
    expected = rows(saved_models.features.embedding.transform(feed_df))
    set_option(BROADCAST_LIMIT_SETTING, "1000")
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    monkeypatch.setattr("tonewire.learning.embedding._CHUNK_BYTES", 15_000)
    vectors_df = spark.read.parquet(f"{small_dir}/saved_vectors.parquet")
    result = Embedding(vectors_df, saved_models.stop_words).transform(feed_df)
    assert (
        "hashpartitioning" not in get_executed_plan(result)
        and get_executed_plan(result).count("Exchange") == 4
    )
    assert sorted(rows(result)) == sorted(expected)


def test_small_batch_uses_broadcast_join_with_large_vocabulary(
    spark, small_dir, set_option, saved_models
):
    batch_df = messages(spark, "love it so much", "so very sad today", None)
    expected = rows(saved_models.features.embedding.transform(batch_df))
    set_option(BROADCAST_LIMIT_SETTING, "100000")
    vectors_df = spark.read.parquet(f"{small_dir}/saved_vectors.parquet")
    result = Embedding(vectors_df, saved_models.stop_words).transform(batch_df)
    assert "ArrowEvalPython" not in get_executed_plan(
        result
    ) and "BroadcastHashJoin" in get_executed_plan(result)
    assert sorted(rows(result)) == expected


def test_scaling_does_not_clip_and_centres_a_constant_feature(spark):
    def create_features_df(*pairs):
        return create_df(spark, FEATURE_SCHEMA, *[(a, b, *[0.0] * 7) for a, b in pairs])

    ranges = Ranges.fit(create_features_df((0, 5), (10, 5)))
    scaled_df = ranges.transform(create_features_df((5, 5), (-10, 7), (20, 5)))
    assert rows(scaled_df.select("f0", "f1")) == [(0.5, 0.5), (-1, 0.5), (2, 0.5)]
    assert rows(
        Ranges.fit(create_features_df()).transform(create_features_df((1, 2)))
    ) == [(0.5,) * 9]


def test_feature_vector_preserves_feature_order(spark):
    (vector,) = (
        create_df(spark, FEATURE_SCHEMA, tuple(range(9)))
        .select(feature_vector())
        .first()
    )
    assert list(vector) == list(range(9))


def test_streaming_features_match_batch_features(spark, tmp_path, embedding_of):
    features = TextFeatures(embedding_of(VECTORS), Ranges((-1.0,) * 9, (3.0,) * 9))
    source = FileStreamSource(
        spark, tmp_path / "inbox", "message_id long, sentences string"
    )
    input_rows = list(enumerate(TEXTS))
    source.deliver(*input_rows[:7])
    source.deliver(*input_rows[7:])
    streamed_df = features.transform_stream(source.stream, str(tmp_path / "features"))
    assert sorted(rows(streamed_df)) == sorted(
        rows(features.transform(messages(spark, *TEXTS)))
    )
    with pytest.raises(ValueError, match="transform_stream"):
        features.transform(source.stream)
