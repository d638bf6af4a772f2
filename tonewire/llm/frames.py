"""Shared DataFrame utilities for row keys, materializing intermediate results and skewed joins."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonewire.execution import default_settings
from tonewire.llm.arrays import CHUNK_BYTES, get_lengths, slices_by_size
from tonewire.operators.joins import lookup
from tonewire.sources import storage

# Composite key that identifies a row and defines its order in the corpus; see ``with_row_keys``.
RANK, TIE = ROW_KEY = ("_row_rank", "_row_tie")
ROW_KEY_SCHEMA = f"{RANK} long, {TIE} long"
_RANK_OF_NULL = 2**63 - 1

_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _write_and_reread(path: str, rows: DataFrame) -> DataFrame:
    with default_settings(rows.sparkSession, _DROP_SHUFFLE_FILES):
        rows.write.parquet(f"{path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a shared scratch table, clean up the shuffle files and return the table."""
    return _write_and_reread(
        storage.create_scratch_folder(rows.sparkSession, purpose), rows
    )


@contextmanager
def workspace(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope whose scratch data is deleted on exit.

    Yields a function that materializes one result table, which outlives the scope.
    """
    path = storage.create_scratch_folder(spark, purpose)
    with storage.scratch_scope():
        yield partial(_write_and_reread, path)


def evaluate_once(expr: Column) -> Column:
    """Prevent the optimiser from inlining an expensive expression wherever its column is used."""
    return F.explode(F.array(expr))


def with_struct_fields(
    rows: DataFrame, struct_column: Column, field_names: Sequence[str]
) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_column = f"_{uuid.uuid4().hex}"
    return (
        rows.withColumn(temp_column, struct_column)
        .drop(*field_names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def with_computed_columns(
    rows: DataFrame,
    source: Column | str,
    kernel: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to chunks of ``source``.

    The other columns stay in the JVM, and no shuffle is required.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    @F.arrow_udf(struct_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slices_by_size(get_lengths(batch), chunk_size):
                columns = zip(kernel(batch[chunk]), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return with_struct_fields(rows, evaluate_once(compute(source)), struct_type.names)


def with_row_keys(rows: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add the surrogate key ``ROW_KEY``, which is unique even for null or duplicate ids.

    Keys are ordered by id, nulls last, and then by row content. Only rows with non-unique ids
    are materialized, to keep their generated tie-breakers stable.
    """
    rank = F.coalesce(F.col(id_column).cast("long"), F.lit(_RANK_OF_NULL))
    ranked = rows.withColumns({RANK: rank, TIE: F.lit(0).cast("long")})
    counts = ranked.groupBy(RANK).count()
    duplicate_ids = materialize(
        counts.where(F.col("count") > 1).select(RANK, F.col("count").alias(TIE)), "ids"
    )
    if duplicate_ids.isEmpty():
        return ranked
    row_json = F.to_json(F.struct("*"))
    flagged = lookup(ranked.drop(TIE), duplicate_ids, RANK, row_json)
    duplicates = flagged.where(F.col(TIE).isNotNull()).withColumn(
        TIE, F.monotonically_increasing_id()
    )
    ordered = (
        materialize(duplicates, "tied")
        .withColumn(TIE, F.struct(row_json, TIE))
        .orderBy(TIE)
    )
    numbered = materialize(
        ordered.withColumn(TIE, F.monotonically_increasing_id()), "numbered"
    )
    return (
        flagged.where(F.col(TIE).isNull())
        .withColumn(TIE, F.lit(0).cast("long"))
        .union(numbered)
    )


def rank_to_id(rank: Column) -> Column:
    """Convert a row key's rank back to the original id."""
    return F.nullif(rank, F.lit(_RANK_OF_NULL))


def with_earliest(rows: DataFrame, key: str, position: Column) -> DataFrame:
    """Add ``earliest``, the minimum ``position`` among rows with the same ``key``."""
    groups = rows.groupBy(key).agg(
        F.min(position).alias("earliest"), F.count("*").alias("size")
    )
    duplicate_keys = materialize(
        groups.where(F.col("size") > 1).drop("size"), "earliest"
    )
    return lookup(rows, duplicate_keys, key, position).withColumn(
        "earliest", F.coalesce("earliest", position)
    )


def salted_window(key: str) -> tuple[WindowSpec, Column]:
    """Return a window partitioned by ``key`` and the ``lane`` salt from ``arrays.salt_hot_keys``.

    Also returns a column that flags hot keys, for which the window covers only some of the rows.
    """
    window = Window.partitionBy(key, F.greatest("lane", F.lit(0)))
    return window, F.max(F.col("lane") != 0).over(window)


def join_on_row_key(keyed: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` on the row key, then drop the key.

    The results scale with the corpus, so they are never broadcast, even for a small corpus.
    """
    result_columns = [name for name in results.columns if name not in ROW_KEY]
    return (
        keyed.drop(*result_columns)
        .join(results.hint("merge"), list(ROW_KEY), "left")
        .drop(*ROW_KEY)
    )
