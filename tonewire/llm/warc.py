"""Web archives: writing pages as WARC files, reading records, and assembling them into captures."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tonewire.llm import arrays, frames
from tonewire.llm.frames import TIE, materialize
from tonewire.llm.warc_format import (
    BLANK_LINE,
    RECORD_SCHEMA,
    CaptureWriter,
    parse_archive,
)
from tonewire.operators.joins import lookup
from tonewire.sources import storage

# Record types that contain or reference the captured content.
CONTENT_TYPES = ("response", "revisit", "resource")

PAGES_PER_ARCHIVE = 50_000

_RECORD_OVERHEAD_BYTES = 1_000


def _serialize_captures(
    writer: CaptureWriter, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for chunk in arrays.iter_chunks(batches, "payload"):
        # A small gzip member ends in a zero byte. Drop it, as Spark writes it as the line separator.
        members = [writer.members(**page)[:-1] for page in chunk.to_pylist()]
        yield pa.record_batch({"members": pa.array(members, pa.binary())})


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1_000,
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new ``folder``.

    Each page produces a request, a response and a metadata record holding its id, each in its own
    gzip member. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: exactly one
    page with the largest id gets the response, even if ids repeat, and the rest get revisit
    records. Null ids sort first, null html is treated as empty, and a missing URL becomes
    ``about:blank``. Spark commits the files, so executor loss causes no missing or duplicate output.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = frames.with_row_keys(
        pages.select("page_id", "url", "html"), "page_id"
    ).select(
        F.struct("page_id", F.col(TIE).alias("tie"), "url").alias("page"),
        payload.alias("payload"),
        frames.evaluate_once(F.sha1(payload)).alias("digest"),
    )
    by_digest = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.max("page").alias("original"), F.count("*").alias("n")
    ).where("n > 1")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = CaptureWriter(uuid.uuid4(), date, compression_level)
    with storage.scratch_scope():
        (
            lookup(
                hashed_pages,
                materialize(originals.drop("n"), "originals"),
                "digest",
                "page",
            )
            .withColumn("original", F.nullif("original", "page"))
            .mapInArrow(partial(_serialize_captures, writer), "members binary")
            .select(F.col("members").cast("string"))
            .write.option("maxRecordsPerFile", PAGES_PER_ARCHIVE)
            .text(folder, compression="none", lineSep="\0")
        )
    storage.rename_part_files(pages.sparkSession, folder, ".warc.gz")


def _parse_archives(
    record: pa.StructType, payloads: bool, batches: Iterator
) -> Iterator:
    fragments = (
        fragment
        for chunk in arrays.iter_chunks(batches, "content")
        for fragment in zip(*[column.to_numpy(False) for column in chunk.columns])
    )
    size_idx = record.get_field_index("payload_bytes")
    rows = []
    n_bytes = 0
    for path, archive_fragments in groupby(fragments, itemgetter(0)):
        for row in parse_archive(path, map(itemgetter(1), archive_fragments), payloads):
            rows.append(row)
            if (
                n_bytes := n_bytes + row[size_idx] + _RECORD_OVERHEAD_BYTES
            ) > arrays.CHUNK_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, record))
                rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_struct_array(pa.array(rows, record))


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Recursively read the ``.warc.gz`` and ``.warc`` files in ``folder``, one row per record.

    ``fields`` holds the HTTP headers or metadata fields. The payload is the raw body after the HTTP
    headers; its size and SHA-1 are computed on read, even if ``payloads`` is False. Compressed
    archives are streamed, but an uncompressed one must fit in task memory. Unparseable data and
    records without a content length are skipped, and incomplete records are marked ``truncated``.
    """
    compressed = spark.read.text(
        folder,
        lineSep=BLANK_LINE.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    ).select(
        "_metadata.file_path",
        F.concat(F.col("value").cast("binary"), F.lit(BLANK_LINE)),
    )
    uncompressed = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    arrow_type = to_arrow_type(StructType.fromDDL(RECORD_SCHEMA))
    fragments = uncompressed.select("path", "content").union(compressed)
    return fragments.mapInArrow(
        partial(_parse_archives, arrow_type, payloads), RECORD_SCHEMA
    )


def _is_content_record() -> Column:
    return F.coalesce(F.col("record_type").isin(*CONTENT_TYPES), F.lit(False))


def _assign_capture_ids(records: DataFrame, max_hops: int) -> DataFrame:
    """Assign ``capture_id`` by breadth-first search from content records over undirected links."""
    directed_edges = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    edges = directed_edges.union(directed_edges.select("other", "record_id"))

    def make_path(hops: int, capture_id_col: str) -> Column:
        return F.struct(
            F.lit(hops).alias("hops"), F.col(capture_id_col).alias("capture_id")
        )

    visited = records.where(_is_content_record()).select(
        "record_id", make_path(0, "record_id").alias("way")
    )
    for hops in range(1, max_hops + 1):
        frontier = visited.where(F.col("way.hops") == hops - 1)
        neighbours = lookup(edges, frontier, "record_id", "other").where(
            F.col("way").isNotNull()
        )
        paths = visited.union(
            neighbours.select("other", make_path(hops, "way.capture_id"))
        )
        visited = materialize(
            paths.groupBy("record_id").agg(F.min("way").alias("way")), "placed"
        )
    return visited.select("record_id", "way.capture_id")


def assemble_captures(records: DataFrame, max_hops: int = 2) -> DataFrame:
    """Join records on their concurrent-to ids into one nested row per capture.

    Each row has the ``capture_id``, the ``response`` (or revisit or resource) with that id, and its
    ``requests`` and ``metadata``, sorted by id. Links are followed in both directions and across
    archives for up to ``max_hops`` hops, e.g. from metadata via the request. Each record is
    assigned to the nearest content record, breaking ties by smallest id. An unmatched record
    becomes a capture with a null response. Records are deduplicated by id, and other record types
    are dropped.
    """
    is_capture_record = F.col("record_type").isin("request", "metadata", *CONTENT_TYPES)
    columns = StructType.fromDDL(RECORD_SCHEMA).names
    record = F.struct(*columns)

    def collect_records(record_type: str) -> Column:
        def compare_ids(left: Column, right: Column) -> Column:
            return F.when(left.record_id < right.record_id, -1).otherwise(1)

        return F.array_sort(
            F.collect_list(F.when(F.col("record_type") == record_type, record)),
            compare_ids,
        )

    with frames.workspace(records.sparkSession, "captures") as persist:
        deduped = (
            records.where(is_capture_record)
            .select(columns)
            .dropDuplicates(["record_id"])
        )
        records = materialize(deduped, "records")
        capture_ids = _assign_capture_ids(records, max_hops)
        non_content = records.where(~_is_content_record()).join(
            capture_ids, "record_id", "left"
        )
        return persist(
            non_content.unionByName(
                records.where(_is_content_record()), allowMissingColumns=True
            )
            .groupBy(F.coalesce("capture_id", "record_id").alias("capture_id"))
            .agg(
                F.first(F.when(_is_content_record(), record), ignorenulls=True).alias(
                    "response"
                ),
                collect_records("request").alias("requests"),
                collect_records("metadata").alias("metadata"),
            )
        )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``, the assembled capture that a revisit refers to, or null if there is none."""
    target_id = F.when(
        F.col("response.record_type") == "revisit", F.col("response.refers_to")
    )
    capture = F.struct("capture_id", "response", "requests", "metadata")
    originals = captures.select(
        F.col("capture_id").alias("_target"), capture.alias("original")
    )
    # Non-revisit captures use their own id as the join key to avoid skew on null keys.
    keyed = captures.drop("original").withColumn(
        "_target", F.coalesce(target_id, "capture_id")
    )
    resolved = lookup(keyed, originals, "_target", "capture_id").drop("_target")
    return resolved.withColumn(
        "original", F.when(target_id.isNotNull(), F.col("original"))
    )
