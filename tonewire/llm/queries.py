"""Predefined corpus jobs, each taking a Spark session and a directory of Parquet tables.

Jobs return counts and digests instead of full texts, so results are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.execution import ensure_parallelism
from tonewire.llm import (
    bpe,
    decontamination,
    licences,
    lines,
    quality,
    simhash,
    substrings,
    warc,
)
from tonewire.llm.language_model import LanguageModel
from tonewire.llm.toxicity import PositiveUnlabelledLearner
from tonewire.llm.warc_format import PAGE_ID_FIELD
from tonewire.sources import storage

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, table_dir, "documents"))


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def token_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    encoded = bpe.encode(
        _read_documents(spark, table_dir), vocabulary, packed=True, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five folds from training.

    Only toxic labels are used as labelled examples; the rest only contribute to the class prior.
    """
    documents = _read_documents(spark, table_dir)
    is_held_out = _in_fold(5, 0)
    labels = read_table(spark, table_dir, "labels").filter(
        ~is_held_out & F.col("toxic").isin(0, 1)
    )
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    positives = labels.filter(F.col("toxic") == 1)
    model = PositiveUnlabelledLearner().fit(
        documents.filter(~is_held_out), positives, prior
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and outlier check."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = quality.assess_quality(_read_documents(spark, table_dir))
    return assessed.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def archived_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return one row per capture."""
    archive_dir = f"{storage.create_scratch_folder(spark, 'archives')}/warc"
    warc.write_archives(
        ensure_parallelism(read_table(spark, table_dir, "pages")), archive_dir
    )
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_dir, payloads=False)
    )

    def extract_page_id(metadata_column: str) -> Column:
        return F.get(metadata_column, 0)["fields"][PAGE_ID_FIELD].cast("long")

    def resolve_payload_field(name: str) -> Column:
        return F.coalesce(f"original.response.{name}", f"response.{name}").alias(name)

    return warc.resolve_revisits(captures).select(
        extract_page_id("metadata").alias("page_id"),
        resolve_payload_field("payload_bytes"),
        resolve_payload_field("payload_digest"),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        "response.target_uri",
        F.get("requests", 0)["start_line"].alias("request_line"),
    )


def near_duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's fingerprint, near-duplicate cluster and cluster representative flag."""
    clustered = simhash.find_near_duplicates(_read_documents(spark, table_dir))
    fingerprint_hex = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return clustered.select("doc_id", fingerprint_hex, "component_id", "kept")


def repeated_substrings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, with a digest of the remainder."""
    return substrings.remove_repeated_substrings(
        _read_documents(spark, table_dir)
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlap size, matched items and spans."""
    benchmark = read_table(spark, table_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, table_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.to_json("spans").alias("spans"),
    )


def repeated_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's text after line deduplication, with details of the removed lines."""
    near_duplicates = F.filter("removed_lines", lambda line: line.edits > 0)
    return lines.remove_repeated_lines(_read_documents(spark, table_dir)).select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.size(near_duplicates).cast("long").alias("n_near_copies"),
        F.to_json("removed_lines").alias("removed_lines"),
        "text",
    )


def stated_licences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences it matches or declares."""
    return licences.scan_licences(_read_documents(spark, table_dir)).select(
        "doc_id",
        "canonical_digest",
        "licence",
        F.array_join("licences", ",").alias("licences"),
    )


def language_model_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's log probability, holding out one of seven folds from training."""
    documents = _read_documents(spark, table_dir)
    is_held_out = _in_fold(7, 2)
    model = LanguageModel.fit(documents.filter(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
