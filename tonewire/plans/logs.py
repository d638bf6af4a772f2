"""Jobs that process the word logs, prediction logs and failed batches of previous runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.learning.classifiers import DEFAULT_MODELS
from tonewire.learning.store import ModelTables
from tonewire.operators import monitoring, words
from tonewire.operators.labelling import attach_labels
from tonewire.plans import inputs, sql
from tonewire.sources.delimited import HEADED_TSV
from tonewire.sources.labelled import LabelledFolder
from tonewire.sources.logs import WORD_COUNTS_SCHEMA
from tonewire.sources.storage import create_scratch_folder
from tonewire.sources.tables import Tables
from tonewire.streaming import recovery


def single_file_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """Export word totals to a single sorted file and read it back with record numbers."""
    totals = words.sum_counts(
        words.parse_valid_counts(inputs.word_log(Tables(spark, table_dir)))
    )
    path = f"{create_scratch_folder(spark, 'export')}/words"
    HEADED_TSV.export_sorted(totals, path, words.report_order())
    return HEADED_TSV.read_numbered(spark, path, WORD_COUNTS_SCHEMA)


SINGLE_FILE_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word) AS record_no, *
FROM (SELECT word, sum(count)::BIGINT AS count FROM {sql.VALID_WORD_LOG} GROUP BY word)"""


def reconcile_run_logs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reconcile log row counts per micro-batch to detect partial or duplicate writes."""
    tables = Tables(spark, table_dir)
    return monitoring.reconcile_logs(
        tables.read("word_log"), tables.read("prediction_log"), DEFAULT_MODELS
    )


RECONCILE_RUN_LOGS_SQL = """
WITH words AS (SELECT run_id, batch_id, count(*) AS n FROM word_log GROUP BY ALL)
SELECT run_id, batch_id, coalesce(any_value(n), 0) AS word_rows,
    count(*) FILTER (model = 'RF') AS rf_rows, count(*) FILTER (model = 'LR') AS lr_rows,
    count(*) FILTER (model = 'ANN') AS ann_rows,
    CASE WHEN rf_rows + lr_rows + ann_rows = 0 THEN 'unscored'
        WHEN rf_rows = lr_rows AND lr_rows = ann_rows THEN 'even' ELSE 'uneven' END AS status
FROM words FULL JOIN prediction_log USING (run_id, batch_id)
GROUP BY run_id, batch_id"""


def sentiment_timeline(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the hourly and rolling 24-hour share of class 1 in the logged predictions."""
    return monitoring.sentiment_timeline(
        Tables(spark, table_dir).read("prediction_log")
    )


SENTIMENT_TIMELINE_SQL = f"""
WITH hourly AS (
    SELECT model, date_trunc('hour', time) AS hour, count(*) AS messages, sum(value) AS ones
    FROM (
        SELECT model, {sql.parse_timestamp("datetime")} AS time, {sql.parse_number("prediction")} AS value
        FROM prediction_log)
    WHERE time IS NOT NULL AND value IN (0, 1)
    GROUP BY ALL)
SELECT model, {sql.format_time("hour")} AS hour_start, messages, ones / messages AS share_one,
    sum(ones) OVER last_day / sum(messages) OVER last_day AS share_one_24h
FROM hourly
WINDOW last_day AS (PARTITION BY model ORDER BY hour RANGE INTERVAL 23 HOURS PRECEDING)"""


def replay_failed_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recover and classify messages from unquoted error files, keeping their timestamps."""
    tables = Tables(spark, table_dir)
    models = ModelTables(tables).load()
    lines = tables.read("failed_lines")
    results = recovery.replay_failed_lines(lines, models, inputs.new_output(spark))
    return results.select(
        "line_id", "status", "datetime", "sentences", "rf", "lr", "ann"
    )


REPLAY_FAILED_BATCHES_SQL = f"""
WITH recovered AS (
    SELECT line_id, regexp_extract(line, '(?s)(.*),(.*)', 2) AS datetime,
        regexp_extract(line, '(?s)(.*),(.*)', 1) AS sentences
    FROM failed_lines WHERE {sql.parse_timestamp("datetime")} IS NOT NULL)
SELECT line_id, if(datetime IS NULL, 'rejected', 'replayed') AS status, datetime, sentences,
    rf, lr, ann
FROM failed_lines LEFT JOIN {sql.predicted("recovered")} USING (line_id)"""


def rescore_prediction_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """Backfill logged predictions using the saved models and count the changes per run."""
    tables = Tables(spark, table_dir)
    output = inputs.new_output(spark, tags=["run_id", "previous"])
    recovery.rescore_predictions(
        tables.read("prediction_log"), ModelTables(tables).load(), output
    )
    rescored = output.logged_predictions().withColumn(
        "run_id", F.col("run_id").cast("long")
    )
    return monitoring.compare_predictions(rescored, "run_id")


RESCORE_PREDICTION_LOG_SQL = f"""
WITH logged AS (
    SELECT run_id, model AS logged_by, sentences, {sql.parse_number("prediction")} AS previous
    FROM prediction_log)
SELECT run_id, model, count(*) AS messages, count(*) FILTER (previous = prediction) AS unchanged,
    count(*) FILTER (previous = 0 AND prediction = 1) AS to_one,
    count(*) FILTER (previous = 1 AND prediction = 0) AS to_zero,
    count(*) FILTER (previous IS NULL OR previous NOT IN (0, 1)) AS repaired
FROM {sql.with_predictions("logged")} WHERE model = logged_by GROUP BY run_id, model"""


def label_prediction_logs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Join training labels to the logged predictions and write the result for evaluation."""
    tables = Tables(spark, table_dir)
    folder = LabelledFolder(spark, create_scratch_folder(spark, "labels"))
    folder.write(
        attach_labels(tables.read("prediction_log"), inputs.train_messages(tables))
    )
    return folder.read()


LABEL_PREDICTION_LOGS_SQL = f"""
WITH majority AS (
    SELECT sentences, (avg(label) > 0.5)::DOUBLE AS label FROM {sql.VALID_TRAIN_MESSAGES}
    WHERE sentences <> '' GROUP BY sentences HAVING 2 * sum(label) <> count(*))
SELECT model, nullif(datetime, '') AS datetime, nullif(sentences, '') AS sentences,
    nullif(prediction, '') AS prediction, label
FROM prediction_log LEFT JOIN majority USING (sentences)"""
