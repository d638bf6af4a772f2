"""Check the physical plan properties that jobs depend on to scale."""

import pytest

from tests.helpers import STOP_WORDS, get_executed_plan
from tonewire.operators import terms, words
from tonewire.plans import features, messages, quality, scoring, vocabulary
from tonewire.sources.labelled import parse_training_lines
from tonewire.sources.tables import Tables


@pytest.fixture(autouse=True)
def unabridged_plans(set_option):
    set_option("spark.sql.debug.maxToStringFields", "1000")


@pytest.fixture
def feed(spark, small_dir):
    return Tables(spark, small_dir).read("feed_messages")


def test_word_count_prunes_columns_and_partially_aggregates_before_single_shuffle(feed):
    plan = get_executed_plan(words.count_words(feed, STOP_WORDS))
    assert "ReadSchema: struct<sentences:string>" in plan
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_count"
    )
    assert "Python" not in plan and "lambdafunction" not in plan


def test_scoring_does_not_shuffle_and_runs_each_model_once(feed, saved_models):
    for result_df in (
        saved_models.predict(feed),
        saved_models.score(feed, "message_id"),
    ):
        plan = get_executed_plan(result_df)
        assert "Exchange" not in plan and "BatchEvalPython" not in plan
        assert (plan.count("look_up("), plan.count("classify(")) == (1, 2)


@pytest.mark.parametrize(
    "job",
    [
        messages.tokenize,
        messages.remove_stop_words,
        messages.message_bigrams,
        messages.ngrams,
        messages.content_words,
        vocabulary.bigram_frequency,
        vocabulary.document_word_counts,
        vocabulary.words_by_label,
        vocabulary.trending_words,
        vocabulary.approx_vocabulary_size,
        features.vocabulary_coverage,
        features.feature_range_drift,
        scoring.predict_linear,
        quality.threshold_sweep,
    ],
)
def test_text_is_tokenized_once(spark, small_dir, job):
    assert get_executed_plan(job(spark, small_dir)).count("regexp_extract_all") == 1


def test_training_sequences_are_tokenized_once(feed):
    for sequences_df in (
        terms.bigram_sequences(feed),
        terms.word_sequences(feed, STOP_WORDS),
    ):
        assert (
            get_executed_plan(sequences_df.groupBy("terms").count()).count(
                "regexp_extract_all"
            )
            == 1
        )


def test_training_lines_are_split_once(spark, small_dir):
    parsed_df = parse_training_lines(Tables(spark, small_dir).read("train_lines"))
    assert (
        get_executed_plan(parsed_df.filter("label = 1")).count("regexp_extract_all")
        == 1
    )


def test_ranking_does_not_shuffle_vocabulary_by_count(spark, small_dir, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_executed_plan(vocabulary.word_ranking(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_trending_words_applies_partial_limit_before_shuffling_by_day(spark, small_dir):
    assert "20, Partial" in get_executed_plan(
        vocabulary.trending_words(spark, small_dir)
    )


@pytest.mark.parametrize("job", [quality.classification_report, quality.fbeta_scores])
def test_report_scans_input_once_and_prunes_text_column(spark, small_dir, job):
    plan = get_executed_plan(job(spark, small_dir))
    assert plan.count("FileScan") == 1 and "sentences" not in plan


def test_neighbour_search_uses_only_equi_joins(spark, small_dir):
    plan = get_executed_plan(features.similar_words(spark, small_dir))
    assert "Cartesian" not in plan and "NestedLoop" not in plan
