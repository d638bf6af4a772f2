"""Jobs that replay a table as a stream and return the streaming output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire import app
from tonewire.columns import DATETIME, PREDICTION, TEXT
from tonewire.execution import default_settings
from tonewire.functions.text import text_or_empty
from tonewire.learning.store import ModelTables
from tonewire.operators import monitoring, prepare, words
from tonewire.plans import inputs, sql
from tonewire.plans.vocabulary import WORD_FREQUENCY_SQL
from tonewire.sources.output import OutputFolder
from tonewire.sources.storage import create_scratch_folder
from tonewire.sources.tables import Tables
from tonewire.streaming import live
from tonewire.streaming.fanout import FanOut
from tonewire.streaming.recovery import retry_failed_batches
from tonewire.streaming.replay import TableReplay
from tonewire.streaming.runner import archive_stream
from tonewire.streaming.sinks import PredictionWriter, WordCounter

DELIVERY = "batch_id"

# A replay stops once all input is processed; this timeout only guards against a hang.
REPLAY_MINUTES = 7 * 24 * 60


def _replay_into(live_table: live.LiveTable, rows: DataFrame, key: str) -> DataFrame:
    replay = TableReplay(rows, key)
    live_table.consume(replay.stream, replay.until_done)
    return live_table.read()


def _cast_delivery_id(log_df: DataFrame) -> DataFrame:
    return log_df.withColumn(DELIVERY, F.col(DELIVERY).cast("long"))


def _read_logged_counts(output: OutputFolder) -> DataFrame:
    return _cast_delivery_id(words.parse_valid_counts(output.word_log.read()))


def sentiment_app_saved_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the application end to end with the saved models and summarise its final outputs."""
    feed_df = inputs.read_feed_stream(Tables(spark, table_dir))
    output = inputs.new_output(spark)
    app.run_application(
        feed_df, REPLAY_MINUTES, app.ModelSource(table_dir), output, follow=False
    )
    return output.summary()


SENTIMENT_APP_SAVED_RUN_SQL = sql.summarize_run(["RF", "LR", "ANN"])


def stream_timed_run(
    spark: SparkSession, table_dir: str, minutes: int = 1
) -> DataFrame:
    """Stream the feed for ``minutes``, process the backlog and consolidate the output."""
    feed_df = inputs.read_feed_stream(Tables(spark, table_dir))
    output = inputs.new_output(spark)
    models = app.ModelSource(table_dir)
    app.run_application(
        feed_df, minutes, models, output, catch_up=True, report_in_parts=True
    )
    return output.summary()


def stamp_datetime(spark: SparkSession, table_dir: str) -> DataFrame:
    """Add received-time and processing-time timestamps to each streamed message."""
    feed_df = inputs.read_feed_stream(Tables(spark, table_dir), "message_id").drop(TEXT)
    timestamped_df = prepare.stamp_datetime(feed_df, name="processed_at")
    return archive_stream(timestamped_df, create_scratch_folder(spark, "stamps"))


def stream_word_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Log the stream's content words and write the ranked vocabulary once it stops."""
    tables = Tables(spark, table_dir)
    output = inputs.new_output(spark)
    inputs.stream_feed_into(output, tables, WordCounter(output, tables.stop_words()))
    output.write_word_report()
    return output.word_report()


STREAM_WORD_REPORT_SQL = WORD_FREQUENCY_SQL


def stream_word_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the word counts logged for each delivery, before consolidation."""
    tables = Tables(spark, table_dir)
    output = inputs.new_output(spark, [DELIVERY])
    inputs.stream_feed_into(output, tables, WordCounter(output, tables.stop_words()))
    return words.sum_counts(_read_logged_counts(output), DELIVERY)


STREAM_WORD_FREQUENCY_SQL = f"""
SELECT batch_id, word, count(*) AS count FROM {sql.FEED_WORDS} GROUP BY batch_id, word"""


def stream_classify(spark: SparkSession, table_dir: str) -> DataFrame:
    """Classify the stream with each saved model and return the merged predictions."""
    tables = Tables(spark, table_dir)
    output = inputs.new_output(spark)
    models = ModelTables(tables).load()
    inputs.stream_feed_into(output, tables, PredictionWriter(output, models))
    output.merge_predictions(models.names, in_parts=True)
    return output.merged_predictions().withColumns(
        {TEXT: text_or_empty(TEXT), PREDICTION: F.col(PREDICTION).cast("double")}
    )


STREAM_CLASSIFY_SQL = f"""
SELECT model, {sql.format_time("received_at")} AS datetime, coalesce(sentences, '') AS sentences,
    prediction
FROM {sql.with_predictions("feed_messages")}"""


def stream_fanout(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fan out one stream to the word counter and classifiers, and return per-delivery totals."""
    tables = Tables(spark, table_dir)
    output = inputs.new_output(spark, [DELIVERY])
    models = ModelTables(tables).load()
    inputs.stream_feed_into(output, tables, *app.build_default_sinks(output, models))
    predictions_df = _cast_delivery_id(output.logged_predictions())
    return monitoring.compute_delivery_totals(
        _read_logged_counts(output), predictions_df, DELIVERY, models.names
    )


STREAM_FANOUT_SQL = f"""
WITH words AS (SELECT batch_id, count(*) AS n FROM {sql.FEED_WORDS} GROUP BY batch_id)
SELECT batch_id, coalesce(any_value(n), 0) AS logged_words, count(*) AS logged_predictions,
    count(*) FILTER (model = 'RF' AND prediction = 1) AS rf_ones,
    count(*) FILTER (model = 'LR' AND prediction = 1) AS lr_ones,
    count(*) FILTER (model = 'ANN' AND prediction = 1) AS ann_ones
FROM {sql.with_predictions("feed_messages")} LEFT JOIN words USING (batch_id) GROUP BY batch_id"""


def _count_words_strictly(tables: Tables) -> OutputFolder:
    output = inputs.new_output(tables.spark, [DELIVERY])
    counter = WordCounter(output, tables.stop_words(), require_text=True)
    replay = TableReplay(tables.read("feed_messages"), DELIVERY)
    feed_df = inputs.stamp_received_time(replay.stream, DELIVERY)
    FanOut(feed_df, output, [counter], delivery=DELIVERY).run(replay.until_done)
    return output


def stream_dead_letter(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dead-letter deliveries with any null text, count words in the rest and report outcomes."""
    tables = Tables(spark, table_dir)
    output = _count_words_strictly(tables)
    source_df = tables.read("feed_messages")
    failed_df = output.errors.messages(f"{DELIVERY} long")
    return monitoring.get_delivery_outcomes(
        source_df, failed_df, _read_logged_counts(output), DELIVERY
    )


STREAM_DEAD_LETTER_SQL = f"""
WITH words AS (SELECT batch_id, count(*) AS pairs FROM {sql.FEED_WORDS} GROUP BY batch_id),
deliveries AS (
    SELECT batch_id, count(*) AS size, bool_or(sentences IS NULL) AS failed
    FROM feed_messages GROUP BY batch_id)
SELECT batch_id, if(failed, 'failed', 'done') AS status, if(failed, size, 0) AS saved_messages,
    if(failed, 0, coalesce(pairs, 0)) AS logged_words
FROM deliveries LEFT JOIN words USING (batch_id)"""


def retry_failed_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Retry dead-lettered deliveries, treating null text as empty, and rank all words."""
    tables = Tables(spark, table_dir)
    output = _count_words_strictly(tables)
    retry_failed_batches(output, [WordCounter(output, tables.stop_words())])
    output.write_word_report()
    return output.word_report()


RETRY_FAILED_DELIVERIES_SQL = WORD_FREQUENCY_SQL


def upsert_word_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Seed a word totals table from the word log and upsert each micro-batch into it."""
    tables = Tables(spark, table_dir)
    totals = live.WordTotals(
        spark, create_scratch_folder(spark, "totals"), tables.stop_words()
    )
    totals.start_from(words.parse_valid_counts(inputs.word_log(tables)))
    return _replay_into(totals, tables.read("feed_messages"), DELIVERY)


UPSERT_WORD_TOTALS_SQL = f"""
SELECT word, sum(count)::BIGINT AS count, {sql.format_time("max(received_at)")} AS last_seen
FROM (
    SELECT word, 1 AS count, received_at FROM {sql.FEED_WORDS}
    UNION ALL
    SELECT word, count, NULL FROM {sql.VALID_WORD_LOG})
GROUP BY word"""


def stream_hourly_sentiment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Maintain hourly prediction counts per saved model, including late-arriving messages."""
    tables = Tables(spark, table_dir)
    models = ModelTables(tables).load()
    hourly_counts = live.HourlySentiment(
        spark, create_scratch_folder(spark, "sentiment"), models
    )
    return _replay_into(hourly_counts, tables.read("feed_messages"), DELIVERY)


STREAM_HOURLY_SENTIMENT_SQL = f"""
SELECT model, {sql.format_hour("received_at")} AS hour_start, count(*) AS messages,
    count(*) FILTER (prediction = 1) AS predicted_one
FROM {sql.with_predictions("feed_messages")} GROUP BY model, hour_start"""


def stream_hourly_top_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Maintain each hour's top ten content words by message count, including late data."""
    tables = Tables(spark, table_dir)
    top_words = live.HourlyTopWords(
        spark, create_scratch_folder(spark, "top-words"), tables.stop_words()
    )
    # State partitions are never coalesced at runtime, so Spark's default of 200 may be unsuitable.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, shuffle_conf):
        return _replay_into(top_words, tables.read("feed_messages"), DELIVERY)


STREAM_HOURLY_TOP_WORDS_SQL = f"""
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY count DESC, word))::INTEGER AS rank,
    word, count
FROM (
    SELECT {sql.format_hour("received_at")} AS hour_start, word, count(*) AS count
    FROM {sql.FEED_WORDS} GROUP BY hour_start, word)
QUALIFY rank <= 10"""


def stream_running_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Maintain each model's running accuracy and F1 over a stream of hand-labelled predictions."""
    running_scores = live.RunningScores(spark, create_scratch_folder(spark, "scores"))
    labelled_df = (
        Tables(spark, table_dir).read("classified_messages").drop(DATETIME, TEXT)
    )
    return _replay_into(running_scores, labelled_df, "row_id")


STREAM_RUNNING_SCORES_SQL = f"""
SELECT model, messages, correct, {sql.percent("correct", "messages")} AS accuracy,
    {sql.f1("hits_0", "support_0", "predicted_0")} AS f1_zero,
    {sql.f1("hits_1", "support_1", "predicted_1")} AS f1_one
FROM (
    SELECT model, count(*) AS messages, count(*) FILTER (label = prediction) AS correct,
        count(*) FILTER (label = 0 AND prediction = 0) AS hits_0,
        count(*) FILTER (label = 1 AND prediction = 1) AS hits_1,
        count(*) FILTER (label = 0) AS support_0, count(*) FILTER (prediction = 0) AS predicted_0,
        count(*) FILTER (label = 1) AS support_1, count(*) FILTER (prediction = 1) AS predicted_1
    FROM {sql.LABELLED_PREDICTIONS} GROUP BY model)"""


def stream_approx_frequent_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate the stream's most frequent content words using a fixed number of counters."""
    tables = Tables(spark, table_dir)
    frequent_words = live.FrequentWords(
        spark, create_scratch_folder(spark, "frequent"), tables.stop_words()
    )
    return _replay_into(frequent_words, tables.read("feed_messages"), DELIVERY)
