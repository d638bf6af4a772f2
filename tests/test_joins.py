import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_column, get_executed_plan, rows, create_df
from tonewire.operators.joins import lookup
from tonewire.sources.storage import materialize


@pytest.mark.parametrize(("threshold", "shuffled"), [("-1", True), ("1m", False)])
def test_skewed_join_key_is_spread_across_partitions(
    spark, set_option, threshold, shuffled
):
    set_option("spark.sql.autoBroadcastJoinThreshold", threshold)
    set_option("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(30_000, numPartitions=4).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS key"
    )
    lookup_df = materialize(
        create_df(spark, "key long, value string", (0, "hot"), (10, "cold")), "known"
    )
    joined_df = lookup(skewed_df, lookup_df, "key", "id")
    assert dict(rows(joined_df.groupBy("value").count())) == {
        "hot": 27_001,
        "cold": 1,
        None: 2_998,
    }
    assert ("SortMergeJoin" in get_executed_plan(joined_df)) == shuffled
    assert (
        max(
            collect_column(
                joined_df.groupBy(F.spark_partition_id()).count().select("count")
            )
        )
        < 15_000
    )
