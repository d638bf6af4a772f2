"""Tables that are updated incrementally from a stream and can be read between micro-batches.

No watermarks are used: a late message always counts toward its original hour.
"""

from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonewire.columns import CLASSES
from tonewire.execution import cached, get_shuffle_partitions, ensure_batch_parallelism
from tonewire.functions import scores
from tonewire.functions.values import format_hour, format_time
from tonewire.learning.classifiers import Models
from tonewire.operators import words
from tonewire.operators.prepare import with_numeric_classes
from tonewire.operators.ranking import top_per_group
from tonewire.sources import storage
from tonewire.sources.tables import create_empty_table
from tonewire.streaming.runner import STOP_WHEN_DRAINED, StopCondition, StreamRun

RECEIVED_AT = "received_at"

# Use RocksDB for state that grows with the vocabulary and would not fit in the executor heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LiveTable(ABC):
    """A Parquet table with one version per micro-batch.

    Readers see the latest complete version, never a partially merged batch. Merges are idempotent:
    a batch whose version already exists is not merged again. Each instance retains the last
    ``kept_versions`` versions it wrote, so that in-flight reads can finish.
    """

    schema: str
    output_mode = "append"
    defaults: Mapping[str, str] | None = None
    kept_versions = 3

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._written: deque[storage.OwnedFolder] = deque()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to ``merged``."""
        return stream

    @abstractmethod
    def merged(self, stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Return the next table version by merging the batch into the stored rows."""

    def read(self) -> DataFrame:
        """Return the current result."""
        return self.stored()

    def consume(
        self, stream: DataFrame, stop: StopCondition = STOP_WHEN_DRAINED
    ) -> None:
        checkpoint = f"{self.folder}/checkpoint"
        stream_run = StreamRun(
            self.prepare(stream), checkpoint, self.output_mode, self.defaults
        )
        stream_run.run(self.merge, stop)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id + 1 > self._latest_version():
            self._write_version(self.merged(self.stored(), batch_df), batch_id + 1)
        else:
            # Force evaluation of the replayed batch so that a stateful query commits its state.
            batch_df.write.format("noop").mode("overwrite").save()

    def stored(self) -> DataFrame:
        version = self._latest_version()
        if version < 0:
            return create_empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(version))

    def _path(self, version: int) -> str:
        return f"{self.folder}/version={version}"

    def _latest_version(self) -> int:
        return max(
            storage.list_complete_partitions(self.spark, self.folder, "version"),
            default=-1,
        )

    def _write_version(self, df: DataFrame, version: int) -> None:
        path = self._path(version)
        if not storage.exists(self.spark, path):
            self._written.append(storage.OwnedFolder(self.spark, path))
        storage.overwrite_table(df.to(StructType.fromDDL(self.schema)), path)
        while len(self._written) > self.kept_versions:
            self._written.popleft().remove()


def _merge_counts(
    stored_df: DataFrame, batch_counts: DataFrame, *keys: str
) -> DataFrame:
    """Add each count column of ``batch_counts`` to the same column of ``stored_df``, per key."""
    sums = [
        F.sum(name).alias(name) for name in batch_counts.columns if name not in keys
    ]
    return (
        stored_df.select(batch_counts.columns)
        .union(batch_counts)
        .groupBy(*keys)
        .agg(*sums)
    )


class BucketedTable(LiveTable):
    """A live table with one row per ``key``, where a micro-batch rewrites only affected buckets.

    Keys are hashed into buckets. A version contains only the buckets that changed, and reads use
    the latest complete version of each bucket. The bucket count is fixed at table creation.
    """

    key: str

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        super().__init__(spark, folder)
        self.buckets = max(
            storage.list_numeric_partitions(spark, folder, "buckets"), default=buckets
        )
        self._listed: dict[int, list[int]] = {}
        self._own: dict[int, storage.OwnedFolder] = {}

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Convert a micro-batch into the updates passed to ``merged``, each with a ``key``."""

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id + 1 <= self._latest_version():
            return
        with cached(self.changes(batch_df)) as updates_df:
            (changed_buckets,) = updates_df.agg(F.collect_set(self._bucket())).first()
            self._write_version(
                self.merged(self.stored(changed_buckets), updates_df), batch_id + 1
            )

    def stored(self, buckets: Collection[int] | None = None) -> DataFrame:
        paths = [
            f"{self._path(version)}/bucket={bucket}"
            for bucket, version in self._current(self._versions()).items()
            if buckets is None or bucket in buckets
        ]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets))

    def _versions(self) -> list[int]:
        return storage.list_complete_partitions(self.spark, self.folder, "version")

    def _current(self, versions: list[int]) -> dict[int, int]:
        """Map each bucket to the latest of ``versions`` that contains it."""
        for version in set(versions) - self._listed.keys():
            self._listed[version] = storage.list_numeric_partitions(
                self.spark, self._path(version), "bucket"
            )
        return {
            bucket: version for version in versions for bucket in self._listed[version]
        }

    def _write_version(self, df: DataFrame, version: int) -> None:
        storage.make_folder(self.spark, f"{self.folder}/buckets={self.buckets}")
        if not storage.exists(self.spark, path := self._path(version)):
            self._own[version] = storage.OwnedFolder(self.spark, path)
        bucketed_df = df.to(StructType.fromDDL(self.schema)).withColumn(
            "bucket", self._bucket()
        )
        repartitioned_df = bucketed_df.repartition(
            get_shuffle_partitions(self.spark), "bucket"
        )
        storage.overwrite_table(repartitioned_df, path, "bucket")
        self._remove_superseded()

    def _remove_superseded(self) -> None:
        """Delete buckets written by this instance that no retained version references."""
        versions = self._versions()
        old_versions = versions[: max(0, len(versions) - self.kept_versions + 1)]
        latest = self._current(old_versions)
        for version in self._own.keys() & set(old_versions[:-1]):
            live_buckets = [
                bucket for bucket in self._listed[version] if latest[bucket] == version
            ]
            for bucket in set(self._listed.pop(version)) - set(live_buckets):
                self._own[version].remove(f"bucket={bucket}")
            if live_buckets:
                self._listed[version] = live_buckets
            else:
                self._own.pop(version).remove()


class WordTotals(BucketedTable):
    """The running ``count`` and ``last_seen`` timestamp of each content word.

    Each bucket is written by one task, so use about one bucket per million words for a large
    vocabulary.
    """

    schema = "word string, count long, last_seen timestamp_ntz"
    key = "word"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: Collection[str],
        buckets: int = 32,
    ):
        super().__init__(spark, folder, buckets)
        self.stop_words = stop_words

    def start_from(self, initial_counts: DataFrame) -> None:
        """Seed a new table with ``word`` and ``count`` values. Do nothing if the table exists."""
        if self._latest_version() < 0:
            self._write_version(words.sum_counts(initial_counts), 0)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        words_df = words.explode_content_words(
            ensure_batch_parallelism(batch_df), self.stop_words, RECEIVED_AT
        )
        return words_df.groupBy("word").agg(
            F.count("*"), F.max(RECEIVED_AT).cast("timestamp_ntz")
        )

    def merged(self, stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        by_word = stored_df.union(batch_df).groupBy("word")
        return by_word.agg(
            F.sum("count").alias("count"), F.max("last_seen").alias("last_seen")
        )

    def read(self) -> DataFrame:
        return self.stored().withColumn("last_seen", format_time("last_seen"))


class HourlySentiment(LiveTable):
    """Counts of messages and class 1 predictions per model and clock hour."""

    schema = "model string, hour_start string, messages long, predicted_one long"

    def __init__(self, spark: SparkSession, folder: str, models: Models):
        super().__init__(spark, folder)
        self.models = models

    def merged(self, stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        hourly_df = ensure_batch_parallelism(batch_df).withColumn(
            "hour_start", format_hour(RECEIVED_AT)
        )
        batch_counts = (
            self.models.score(hourly_df, "hour_start")
            .groupBy("model", "hour_start")
            .agg(
                F.count("*").alias("messages"),
                scores.count_predicted(1.0).alias("predicted_one"),
            )
        )
        return _merge_counts(stored_df, batch_counts, "model", "hour_start")


class HourlyTopWords(LiveTable):
    """The top ``size`` content words by count for each clock hour.

    Spark's state store holds the counts for all hours and words, and emits those updated by a
    micro-batch. Counts only increase, so the new top words must be among the previous top words or
    the updated ones. A batch therefore never needs to scan the other words.
    """

    schema = "hour_start string, rank int, word string, count long"
    output_mode = "update"
    defaults = ROCKSDB_STATE_CONF

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: Collection[str],
        size: int = 10,
    ):
        super().__init__(spark, folder)
        self.stop_words = stop_words
        self.size = size

    def prepare(self, stream: DataFrame) -> DataFrame:
        hourly_df = stream.withColumn("hour_start", format_hour(RECEIVED_AT))
        return words.count_words(hourly_df, self.stop_words, "hour_start")

    def merged(self, stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        candidates = stored_df.unionByName(self._leaders(batch_df)).groupBy(
            "hour_start", "word"
        )
        return self._leaders(candidates.agg(F.max("count").alias("count")))

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_per_group(counts, ["hour_start"], words.report_order(), self.size)


class RunningScores(LiveTable):
    """Cumulative accuracy and F1 per model over all labelled predictions.

    The underlying counts are stored too, because per-batch metrics cannot be averaged.
    """

    _classes = dict(zip(("zero", "one"), CLASSES))
    schema = (
        "model string, messages long, correct long, accuracy double, f1_zero double, f1_one double,"
        " hits_zero long, support_zero long, predicted_zero long,"
        " hits_one long, support_one long, predicted_one long"
    )

    def merged(self, stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        count_exprs = {
            "messages": scores.count_rows(),
            "correct": scores.count_correct(),
        }
        metric_exprs = {"accuracy": scores.percent("correct", "messages")}
        for name, label in self._classes.items():
            class_count_exprs = {
                f"hits_{name}": scores.count_true_positives(label),
                f"support_{name}": scores.count_support(label),
                f"predicted_{name}": scores.count_predicted(label),
            }
            count_exprs |= class_count_exprs
            metric_exprs[f"f1_{name}"] = scores.fscore_from_counts(*class_count_exprs)
        by_model = with_numeric_classes(batch_df).groupBy("model")
        batch_counts = by_model.agg(
            *[expr.alias(name) for name, expr in count_exprs.items()]
        )
        return _merge_counts(stored_df, batch_counts, "model").withColumns(metric_exprs)

    def read(self) -> DataFrame:
        return self.stored().select(
            "model", "messages", "correct", "accuracy", "f1_zero", "f1_one"
        )


class FrequentWords(LiveTable):
    """The most frequent content words (heavy hitters), estimated with a bounded-size summary.

    Let ``total`` be the sum of all word counts. Every word with at least ``2 * tolerance`` of the
    total is reported, and none with less than ``tolerance``. An ``estimate`` never overcounts, and
    undercounts by at most ``tolerance * total``, regardless of input order or batch boundaries.

    Implements the mergeable Misra-Gries summary (Agarwal et al. 2012): add a batch's exact counts,
    then decrement all counters by the value of the largest evicted one.
    """

    schema = "word string, estimate long, total long"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: Collection[str],
        tolerance: float = 0.001,
    ):
        super().__init__(spark, folder)
        self.stop_words = stop_words
        self.tolerance = tolerance
        self.counters = int(2 / tolerance)

    def merged(self, stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        # The rollup's null-word row holds the grand total, so the batch is scanned only once.
        batch_counts = (
            words.explode_content_words(
                ensure_batch_parallelism(batch_df), self.stop_words
            )
            .rollup("word")
            .count()
        )
        top_counts = (
            stored_df.select("word", "estimate")
            .union(stored_df.agg(F.lit(None), F.max("total")))
            .union(batch_counts)
            .groupBy("word")
            .agg(F.sum("estimate").alias("estimate"))
            .orderBy(F.desc("estimate"), F.asc_nulls_first("word"))
            .limit(self.counters + 2)
        )
        global_window = Window.partitionBy()
        exceeds_capacity = F.count("word").over(global_window) > self.counters
        decrement = F.when(
            exceeds_capacity, F.min("estimate").over(global_window)
        ).otherwise(0)
        return top_counts.select(
            "word",
            F.max("estimate").over(global_window).alias("total"),
            (F.col("estimate") - decrement).alias("estimate"),
        ).dropna(subset="word")

    def read(self) -> DataFrame:
        return self.stored().filter(
            F.col("estimate") >= self.tolerance * F.col("total")
        )
