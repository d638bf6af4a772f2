"""Licence detection by hashing canonical text, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewire.functions.text import lower_case
from tonewire.llm import frames
from tonewire.llm.frames import ROW_KEY
from tonewire.llm.licence_texts import iter_licence_texts
from tonewire.sources.tables import create_small_table

MAX_KNOWN_DIGESTS = 1_000_000

# Match a copyright line, optionally followed by "all rights reserved", or a list item number.
# Requiring a copyright symbol or year avoids matching wrapped prose such as "copyright notice".
_SEPARATOR_PATTERN = r"[^\w\n©(]*+"
_COPYRIGHT_PATTERN = rf"(?:©|copyright{_SEPARATOR_PATTERN}(?:©|\(c\))|(?:copyright|\(c\)){_SEPARATOR_PATTERN}(?:\d{{4}}|year|yyyy))[^\n]*+"
_VARIABLE_PARTS_PATTERN = rf"(?md)^{_SEPARATOR_PATTERN}(?:{_COPYRIGHT_PATTERN}(?:\n{_SEPARATOR_PATTERN}all rights reserved)?|\(?\d\d?[.)]\h)"

# Maps spelling variants found in licences, with spaces removed, to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "isation": "ization",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "offence": "offense",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}


def _normalize_text(text: Column) -> Column:
    """Lowercase, strip copyright lines and list numbers, and keep only alphanumerics and newlines."""
    stripped = F.regexp_replace(lower_case(text), _VARIABLE_PARTS_PATTERN, "")
    expanded = F.replace(stripped, F.lit("&"), F.lit("and"))
    return F.regexp_replace(F.replace(expanded, F.lit(" ")), r"[^\p{L}\p{N}\n]++", "")


def _canonical_digest(normalized: Column) -> Column:
    canonical = F.replace(normalized, F.lit("\n"))
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        canonical = F.replace(canonical, F.lit(variant), F.lit(standard))
    return F.when(normalized.rlike(r"[^\n]"), F.sha2(canonical, 256))


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 of a text's canonical form, or null if that form is empty.

    Ignores case, whitespace, punctuation, comment markers, copyright lines, list numbers and
    spelling variants.
    """
    return _canonical_digest(_normalize_text(text))


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    rows = [
        {"licence": licence, "text": text} for licence, text in iter_licence_texts()
    ]
    return create_small_table(spark, rows, "licence string, text string")


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue, such as the SPDX list, from ``<licence>`` or ``<licence>.txt`` files."""
    licence = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return (
        spark.read.text(folder, wholetext=True)
        .select(licence, "value")
        .toDF("licence", "text")
    )


def scan_licences(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Match each full text, and each of its lines, against the catalogue's digests.

    ``catalogue`` has ``licence`` and ``text`` columns. Adds ``canonical_digest``; ``licence``, set
    when the full document matches; and ``licences``, a sorted array that also includes line-level
    matches. Partial quotations of a licence do not match.

    Null and empty texts on either side have no digest and never match. If several licences share
    a text, all are listed and ``licence`` is the first by name. Duplicate rows each get a result.
    """
    spark = documents.sparkSession
    catalogue = builtin_catalogue(spark) if catalogue is None else catalogue
    keyed = frames.with_row_keys(documents)
    normalized = F.col("squeezed")
    is_full_text = F.col("part") == 0
    with frames.workspace(spark, "licences") as save_result:
        digest = frames.evaluate_once(canonical_digest(F.col("text")))
        known_digests = catalogue.select("licence", digest.alias("digest"))
        known_digests = (
            known_digests.dropna()
            .groupBy("digest")
            .agg(F.collect_set("licence").alias("named"))
        )
        known_digests = frames.materialize(known_digests, "known")
        if (num_digests := known_digests.count()) > MAX_KNOWN_DIGESTS:
            raise ValueError(
                f"the catalogue has {num_digests} texts; the limit is {MAX_KNOWN_DIGESTS}"
            )
        parts = F.posexplode(F.array_prepend(F.split(normalized, "\n"), normalized))
        matches = (
            keyed.select(
                *ROW_KEY,
                frames.evaluate_once(_normalize_text(F.col("text"))).alias("squeezed"),
            )
            .select(*ROW_KEY, parts.alias("part", "squeezed"))
            .select(*ROW_KEY, "part", _canonical_digest(normalized).alias("digest"))
            .join(F.broadcast(known_digests), "digest", "left")
            .filter(is_full_text | F.col("named").isNotNull())
            .groupBy(*ROW_KEY)
            .agg(
                F.min(F.when(is_full_text, F.col("digest"))).alias("canonical_digest"),
                F.min(F.when(is_full_text, F.array_min("named"))).alias("licence"),
                F.sort_array(F.array_distinct(F.flatten(F.collect_set("named")))).alias(
                    "licences"
                ),
            )
        )
        scanned = frames.join_on_row_key(keyed, save_result(matches))
    return scanned.withColumn("licences", F.coalesce("licences", F.array()))
