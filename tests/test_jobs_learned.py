"""Check the guaranteed properties of jobs that have no exact expected result."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise, product
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pytest import approx

from tests.compare import assert_matches_sql, run_sql
from tests.helpers import (
    bigrams_of,
    read_table_rows,
    read_stop_words,
    create_df,
    word_counts,
    words_of,
)
from tonewire.columns import FEATURES
from tonewire.learning.skipgram import SkipGram
from tonewire.plans import features, messages, sql, streams, vocabulary


def training_features(table_dir):
    reference = run_sql(
        f"SELECT label, f FROM {sql.with_features(sql.VALID_TRAIN_MESSAGES)}", table_dir
    )
    return reference["label"].to_numpy(), np.array(reference["f"].to_pylist())


@pytest.fixture(params=["few blocks", "over fifty blocks"])
def block_size(request, monkeypatch):
    """Simulate millions of training messages by reducing the block size and pairs per step."""
    if request.param != "few blocks":
        small_block_skipgram = partial(
            SkipGram, terms_per_block=4_000, pairs_per_step=128
        )
        monkeypatch.setattr(
            "tonewire.learning.embedding.SkipGram", small_block_skipgram
        )


@pytest.mark.usefixtures("block_size")
@pytest.mark.parametrize("block", ["word", "bigram"])
def test_adjacent_terms_have_higher_cosine_similarity_than_random_pairs(
    spark, large_dir, block
):
    stop_words = read_stop_words(large_dir)
    texts = [
        row["sentiment_text"] for row in read_table_rows(large_dir, "train_messages")
    ]
    sequences = [
        words_of(t, stop_words) if block == "word" else bigrams_of(t) for t in texts
    ]
    job = features.word_embedding if block == "word" else features.bigram_embedding
    embeddings = job(spark, large_dir).toArrow().to_pandas().set_index(block)

    occurrences = embeddings.pop("occurrences")
    assert occurrences.to_dict() == Counter(
        term for terms in sequences for term in terms
    )
    unit_vectors = embeddings.div(np.linalg.norm(embeddings, axis=1), axis=0)
    assert np.isfinite(unit_vectors).all(axis=None)
    left, right = map(
        list, zip(*[pair for terms in sequences for pair in pairwise(terms)])
    )
    adjacent_similarity = (
        (unit_vectors.loc[left].to_numpy() * unit_vectors.loc[right].to_numpy())
        .sum(axis=1)
        .mean()
    )
    centroid = np.average(unit_vectors, axis=0, weights=occurrences)
    assert adjacent_similarity - centroid @ centroid > 0.2


@pytest.mark.usefixtures("block_size")
def test_learned_features_are_min_max_scaled_and_separate_classes(spark, large_dir):
    result = features.fit_features(spark, large_dir).toArrow().to_pandas()
    values = result[list(FEATURES)].to_numpy()
    labels = result["label"].to_numpy()
    assert sorted(labels) == sorted(training_features(large_dir)[0])
    assert (list(values.min(axis=0)), list(values.max(axis=0))) == ([0] * 9, [1] * 9)
    assert (result.groupby("sentiment_text")[list(FEATURES)].nunique() == 1).all(
        axis=None
    )
    distances = [
        np.linalg.norm(values - values[labels == c].mean(axis=0), axis=1)
        for c in (0, 1)
    ]
    assert np.mean(np.argmin(distances, axis=0) == labels) > 0.8


def test_approx_quantiles_produce_equal_frequency_bins(spark, odd_dir):
    _, values = training_features(odd_dir)
    quantiles = sorted(features.approx_feature_quantiles(spark, odd_dir).collect())
    assert [row[:3] for row in quantiles] == list(
        product(range(9), range(1, 32), [len(values)])
    )
    for feature, quantile_index, _, value in quantiles:
        assert np.mean(values[:, feature] < value - 1e-9) <= quantile_index / 32 + 0.01
        assert np.mean(values[:, feature] <= value + 1e-9) >= quantile_index / 32 - 0.01
    assert all(
        a.cut_value <= b.cut_value
        for a, b in pairwise(quantiles)
        if a.feature == b.feature
    )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_approx_vocabulary_size_is_within_tolerance(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    stop_words = read_stop_words(table_dir)
    terms_by_group = defaultdict(list)
    for row in read_table_rows(table_dir, "feed_messages"):
        for period in ("all", str(row["received_at"].date())):
            terms_by_group[period, "word"] += words_of(row["sentences"], stop_words)
            terms_by_group[period, "bigram"] += bigrams_of(row["sentences"])
    result = vocabulary.approx_vocabulary_size(spark, table_dir).collect()
    assert {row[:2]: row[2:] for row in result} == {
        key: (len(terms), approx(len(set(terms)), rel=0.03))
        for key, terms in terms_by_group.items()
    }


def test_approx_frequent_words_are_within_error_bounds(spark, medium_dir):
    texts = [row["sentences"] for row in read_table_rows(medium_dir, "feed_messages")]
    exact_counts = word_counts(texts, read_stop_words(medium_dir))
    max_error = 0.001 * exact_counts.total()
    result = streams.stream_approx_frequent_words(spark, medium_dir).collect()
    assert {row.total for row in result} == {exact_counts.total()}
    assert {word for word in exact_counts if exact_counts[word] >= 2 * max_error} <= {
        row.word for row in result
    }
    assert all(
        exact_counts[w] >= max_error >= exact_counts[w] - estimate >= 0
        for w, estimate, _ in result
    )


def test_timestamps_reflect_event_time_and_processing_time(spark, odd_dir):
    def now():
        session_tz = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
        return f"{datetime.now(session_tz):%Y-%m-%d %H:%M:%S}"

    start_time = now()
    result = streams.stamp_datetime(spark, odd_dir).collect()
    end_time = now()
    assert sorted(row[:2] for row in result) == sorted(
        (row["message_id"], f"{row['received_at']:%Y-%m-%d %H:%M:%S}")
        for row in read_table_rows(odd_dir, "feed_messages")
    )
    assert all(start_time <= row.processed_at <= end_time for row in result)


def test_timed_run_consolidates_all_available_input(spark, odd_dir, monkeypatch):
    # Each file is a separate micro-batch, and the timeout expires during the first one.
    monkeypatch.setattr("tonewire.sources.streams.BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr(
        "tonewire.app.timedelta", lambda minutes: timedelta(milliseconds=minutes)
    )
    result_df = streams.stream_timed_run(spark, odd_dir)
    assert_matches_sql(result_df, streams.SENTIMENT_APP_SAVED_RUN_SQL, odd_dir)
    assert not spark.streams.active
