"""A lookup join that handles skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.execution import estimate_size_bytes, get_shuffle_partitions
from tonewire.functions import ColumnOrName

# Keys with more rows than this are salted across tasks.
ROWS_PER_SALT = 256

# Salting this many keys per task limits any unsalted key to 1/16 of a task's share of the rows.
_SALTED_KEYS_PER_TASK = 16


def lookup(
    rows: DataFrame, table: DataFrame, key: str, spread_by: ColumnOrName
) -> DataFrame:
    """Left-join a materialized table with one row per ``key``, handling key skew in ``rows``.

    The table is broadcast if its files are within the session's broadcast threshold. Otherwise the
    keys of ``rows`` are counted first, and the most frequent ones are salted by ``spread_by``.
    """
    spark = rows.sparkSession
    broadcast_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    if estimate_size_bytes(table) <= broadcast_threshold:
        return rows.join(F.broadcast(table), key, "left")

    num_partitions = get_shuffle_partitions(spark)
    skewed_keys = (
        rows.groupBy(F.xxhash64(key).alias("_key_hash"))
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(_SALTED_KEYS_PER_TASK * num_partitions)
        .toArrow()
    )
    if not skewed_keys.num_rows:
        return rows.join(table, key, "left")
    salts_by_key = F.broadcast(spark.createDataFrame(skewed_keys))
    num_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(num_partitions))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        hashed = df.withColumn("_key_hash", F.xxhash64(key))
        with_salt_counts = hashed.join(salts_by_key, "_key_hash", "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_key_hash", "_salts")

    left = add_salt(rows, F.pmod(F.xxhash64(spread_by), num_salts))
    right = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return left.join(right, [key, "_salt"], "left").drop("_salt")
