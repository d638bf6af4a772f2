"""From raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output and the table directory.
All but the last return only ``DOCUMENT_COLUMNS`` and drop any other input columns. Every stage
returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.execution import ensure_parallelism
from tonewire.llm import bpe, decontamination, frames, lines, quality, simhash
from tonewire.llm.queries import VOCABULARY_FILE, read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_documents(docs: DataFrame) -> DataFrame:
    return ensure_parallelism(docs.select(*DOCUMENT_COLUMNS))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, null and repetitive texts, and outliers within each language and source."""
    return (
        quality.assess_quality(_select_documents(docs))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update ``n_chars`` and drop documents left blank as a result."""
    deduped = lines.remove_repeated_lines(_select_documents(docs))
    filtered = deduped.filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster."""
    return (
        simhash.find_near_duplicates(_select_documents(docs))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows with null text are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    scanned = decontamination.find_contamination(_select_documents(docs), benchmark)
    return scanned.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and a lossless round-trip flag (null text counts as empty)."""
    encoded = bpe.encode(
        _select_documents(docs), bpe.Vocabulary.load(VOCABULARY_FILE), round_trip=True
    )
    lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", lossless.alias("lossless")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with frames.workspace(spark, "corpus") as save_result:
        for name, stage in filter_stages:
            docs = frames.materialize(stage(spark, docs, sf_dir), name)
        return save_result(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="new Parquet folder for the token ids")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.tables).write.parquet(args.target)


if __name__ == "__main__":
    main()
