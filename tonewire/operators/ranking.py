"""Ranking operators that avoid shuffling a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonewire.functions import ColumnOrName


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark optimizes this pattern into a window group limit before the shuffle, so each task
    shuffles at most ``k`` rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("rank", row_number).filter(F.col("rank") <= k)


def rank_by_count(counts: DataFrame) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a higher ``count``.

    Only the distinct counts are sorted. Counts that sum to ``n`` have fewer than ``sqrt(2n)``
    distinct values, however many rows there are. The ranks are broadcast, since most rows share
    the lowest counts and would skew a shuffle join.
    """
    ties = counts.groupBy("count").agg(F.count("*").alias("ties"))
    cumulative_rows = F.sum("ties").over(Window.orderBy(F.desc("count")))
    ranks = ties.select("count", (cumulative_rows - F.col("ties") + 1).alias("rank"))
    return counts.join(F.broadcast(ranks), "count", "left").select(
        *counts.columns, "rank"
    )
