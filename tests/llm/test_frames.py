import pyarrow as pa
from pyspark.sql import functions as F

from tests.helpers import collect_column, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_in_corpus_order,
    create_edge_case_documents,
)
from tonewire.llm import arrays, frames


def test_row_keys_are_unique_and_in_corpus_order(spark):
    keyed = frames.with_row_keys(create_edge_case_documents(spark)).select(
        *frames.ROW_KEY, "doc_id", "text"
    )
    actual = rows(keyed.orderBy(*frames.ROW_KEY))
    assert len({row[:2] for row in actual}) == len(EDGE_CASE_ROWS)
    assert [row[2:] for row in actual] == sort_in_corpus_order(EDGE_CASE_ROWS)


def test_salting_flags_all_hot_key_rows_and_bounds_partition_size(spark):
    keys_per_task = [[7] * 3_000 + [1, 2], [7, 2], []]
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in keys_per_task
    ]
    salted_batches = [
        part for batch in batches for part in arrays.salt_hot_keys([batch], "key")
    ]
    window, is_hot_key = frames.salted_window("key")
    input_df = spark.createDataFrame(pa.Table.from_batches(salted_batches))
    actual = rows(input_df.select("key", is_hot_key, F.count("*").over(window)))
    assert {row for row in actual if not row[1]} == {(1, False, 1), (2, False, 2)}
    assert (
        len(actual) == 3_004
        and max(size for _, _, size in actual) <= arrays.HOT_KEY_THRESHOLD
    )


def test_workspace_cleans_up_intermediate_outputs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(frames.storage, "_shared_folder", lambda _: str(tmp_path))
    with frames.workspace(spark, "result") as save_result:
        result = save_result(frames.materialize(spark.range(3), "step"))
    assert sorted(collect_column(result)) == [0, 1, 2]
    assert [path.name.split("-")[0] for path in tmp_path.iterdir()] == ["result"]
