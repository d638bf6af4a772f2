"""Corpus-wide deduplication of exact and near-duplicate lines.

Near duplicates are found with a partition-based edit-distance join (Li, Deng, Wang and Feng 2011).
Each line is split into ``max_edits + 1`` segments, so a near duplicate must contain one segment
unchanged and close to its original offset. Each line is indexed by its segments and length, then
probes for lines of equal or slightly shorter length with the few substrings that could match.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import getitem, itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.execution import get_shuffle_partitions
from tonewire.llm import arrays, frames
from tonewire.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    banded_distance,
    pair_sketches,
)
from tonewire.llm.frames import RANK, ROW_KEY, materialize
from tonewire.operators.joins import lookup

# Lines per tile when comparing lines that share an index key. Long lines count once per kB.
TILE_LINES = 2_048

_LINE_KEY = (*ROW_KEY, "line_no")
_INDEX_ENTRY_SCHEMA = "line_id long, key long, indexed boolean, lane int"
_MATCH_COLUMNS = (*_LINE_KEY, "edits", *[f"first{name}" for name in _LINE_KEY])


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _generate_probes(max_edits: int) -> list[tuple[int, int, int]]:
    """Return the (length difference, segment index, shift) triples used to probe the index.

    At least one unchanged segment has no more edits than segments on either side of it, which
    bounds its shift in both directions. The line's own segments are sorted first.
    """
    probes = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return sorted(probes, key=lambda probe: (probe[0], abs(probe[2])))


def _compute_index_keys(lines: list[str], max_edits: int) -> np.ndarray:
    """Hash the line length, segment index and segment text into a lines-by-probes key matrix."""
    lengths = np.fromiter(map(len, lines), np.int64)
    num_segments = max_edits + 1
    keys = []
    for length_diff, segment, shift in _generate_probes(max_edits):
        indexed_lengths = lengths - length_diff
        bounds = (
            (indexed_lengths * n // num_segments + shift).tolist()
            for n in (segment, segment + 1)
        )
        substrings = map(str.encode, map(getitem, lines, map(slice, *bounds)))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, substrings), np.uint64, len(lines)
        )
        keys.append(
            hashes
            + (indexed_lengths * num_segments + segment).astype(np.uint64)
            * arrays.HASH_MULTIPLIER
        )
    return np.column_stack(keys).view(np.int64)


def _decode_lines(lines: pa.Array) -> list[str]:
    return [
        line.decode(errors="replace") for line in arrays.as_bytes(lines).to_numpy(False)
    ]


def _explode_non_blank_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` with its position and a content hash, ``line_id``."""
    lines = texts.select(
        *ROW_KEY, F.posexplode(_split_lines()).alias("line_no", "line")
    )
    id_columns = {
        "line_no": F.col("line_no").cast("long"),
        "line_id": F.xxhash64("line"),
    }
    return lines.filter(F.col("line").rlike(r"\S")).withColumns(id_columns)


def _build_index_entries(
    max_edits: int, min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for chunk in arrays.iter_chunks(batches, "line"):
        lines_with_ids = zip(_decode_lines(chunk["line"]), chunk["line_id"].to_numpy())
        id_by_line = {
            line: line_id for line, line_id in lines_with_ids if len(line) >= min_length
        }
        keys = _compute_index_keys(list(id_by_line), max_edits)
        row_indices, probe_indices = np.divmod(np.arange(keys.size), keys.shape[1])
        line_ids = np.fromiter(id_by_line.values(), np.int64)[row_indices]
        entries = {
            "line_id": line_ids,
            "key": keys.ravel(),
            "indexed": probe_indices <= max_edits,
        }
        yield pa.record_batch(entries)


def _find_index_hits(texts: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Return, per ``line_id``, the ``keys`` on which a probe matched another line's segment."""

    def build_salted_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return arrays.salt_hot_keys(
            _build_index_entries(max_edits, min_length, batches), "key"
        )

    lines = _explode_non_blank_lines(texts.sortWithinPartitions(*ROW_KEY)).select(
        "line_id", "line"
    )
    entries = lines.mapInArrow(build_salted_entries, _INDEX_ENTRY_SCHEMA)
    key_window, is_hot_key = frames.salted_window("key")
    has_multiple_lines = F.min("line_id").over(key_window) != F.max("line_id").over(
        key_window
    )
    flagged = entries.withColumn(
        "met", is_hot_key | has_multiple_lines & F.max("indexed").over(key_window)
    )
    return (
        flagged.filter("met").groupBy("line_id").agg(F.collect_set("key").alias("keys"))
    )


def _build_candidates(texts: DataFrame, hit_lines: DataFrame) -> DataFrame:
    """Join the index hits back to their text, returning one row per line and index key."""
    hits = F.collect_list(F.struct("line_no", "keys")).alias("hits")
    # Force a sort-merge join: the hits grow with the corpus, so they must not be broadcast.
    hits_by_document = materialize(hit_lines.groupBy(*ROW_KEY).agg(hits), "hits").hint(
        "merge"
    )
    line = F.get("lines", F.col("line_no").cast("int")).alias("line")
    return (
        texts.join(hits_by_document, list(ROW_KEY))
        .select(*ROW_KEY, "hits", frames.evaluate_once(_split_lines()).alias("lines"))
        .select("*", F.inline("hits"))
        .select(*_LINE_KEY, "keys", line)
        .select(F.explode("keys").alias("key"), *_LINE_KEY, "line")
    )


def _find_earliest_matches(
    line_keys: tuple, lines: tuple, sketches: tuple, max_edits: int
) -> Iterator:
    """Yield each line's earliest preceding near duplicate in a cell. Input must be in corpus order."""
    bits = np.array(sketches, np.uint64)
    max_bit_diff = SKETCH_BITS_PER_EDIT * max_edits
    for later in range(1, len(lines)):
        for earlier in np.flatnonzero(
            np.bitwise_count(bits[:later] ^ bits[later]) <= max_bit_diff
        ):
            if edits := banded_distance(lines[earlier], lines[later], max_edits):
                yield (*line_keys[later], edits, *line_keys[earlier])
                break


def _verify_candidates(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for chunk in arrays.iter_chunks(batches, "line"):
            encoded = arrays.as_bytes(chunk["line"]).to_pylist()
            lines = [line.decode(errors="replace") for line in encoded]
            cells, *key_columns = (
                chunk[name].to_numpy().tolist() for name in ("cell", *_LINE_KEY)
            )
            yield from zip(cells, zip(*key_columns), lines, pair_sketches(lines))

    def to_record_batch(matches: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(np.array(matches, np.int64).T), _MATCH_COLUMNS)

    pending_matches = []
    for _, cell_rows in groupby(iter_rows(), itemgetter(0)):
        _, *cell_columns = zip(*cell_rows)
        pending_matches.extend(_find_earliest_matches(*cell_columns, max_edits))
        if len(pending_matches) >= TILE_LINES:
            yield to_record_batch(pending_matches)
            pending_matches = []
    if pending_matches:
        yield to_record_batch(pending_matches)


def _find_near_duplicate_lines(
    candidates: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Verify candidates per cell, a pair of tiles with the same key. Most keys have one tile."""
    weight = F.sum(F.greatest(F.octet_length("line") / 1024, F.lit(1)))
    tile_counts = candidates.groupBy("key").agg(
        F.ceil(weight / tile_lines).alias("tiles")
    )
    tiled = lookup(
        candidates, materialize(tile_counts.filter("tiles > 1"), "tiles"), "key", "line"
    )
    own_tile = F.pmod(F.xxhash64(*_LINE_KEY), "tiles")
    other_tile = F.col("other")
    matches = (
        tiled.fillna({"tiles": 1})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn(
            "cell",
            F.xxhash64(
                "key", F.least(own_tile, other_tile), F.greatest(own_tile, other_tile)
            ),
        )
        .select("cell", *_LINE_KEY, "line")
        .repartition(get_shuffle_partitions(candidates.sparkSession), "cell")
        .sortWithinPartitions("cell", *_LINE_KEY)
        .mapInArrow(
            partial(_verify_candidates, max_edits),
            ", ".join(f"{c} long" for c in _MATCH_COLUMNS),
        )
    )
    earliest = F.struct(*[F.col(f"first{name}").alias(name) for name in _LINE_KEY])
    best_match = F.min(F.struct(earliest.alias("earliest"), "edits")).alias("best")
    return matches.groupBy(*_LINE_KEY).agg(best_match).select(*_LINE_KEY, "best.*")


def _find_lines_to_remove(
    texts: DataFrame, max_edits: int, min_length: int, tile_lines: int
) -> DataFrame:
    line_key = F.struct(*_LINE_KEY)
    digest = F.unhex(F.sha2("line", 256).substr(1, 32))
    digests = materialize(
        _explode_non_blank_lines(texts).withColumn("digest", digest).drop("line"),
        "digests",
    )
    lines = materialize(
        frames.with_earliest(digests, "digest", line_key).drop("digest"), "lines"
    )
    is_first = F.col("earliest") == line_key
    exact_duplicates = lines.filter(~is_first).select(*_LINE_KEY, "earliest", F.lit(0))
    hit_lines = lines.filter(is_first).join(
        _find_index_hits(texts, max_edits, min_length), "line_id"
    )
    candidates = _build_candidates(texts, hit_lines)
    near_duplicates = _find_near_duplicate_lines(
        materialize(candidates, "candidates"), max_edits, tile_lines
    )
    removed_line = F.struct(
        F.col("line_no").cast("int").alias("line_no"),
        F.col("edits").cast("int").alias("edits"),
        frames.rank_to_id(F.col("earliest")[RANK]).alias("match_doc_id"),
        F.col("earliest.line_no").cast("int").alias("match_line_no"),
    )
    by_document = near_duplicates.union(exact_duplicates).groupBy(*ROW_KEY)
    return by_document.agg(
        F.sort_array(F.collect_list(removed_line)).alias("removed_lines")
    )


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Remove each line of ``text`` that is within ``max_edits`` character edits of an earlier line.

    Lines are ordered by document id, then line number, and an earlier line counts even if it is
    itself removed. Lines shorter than ``min_length`` characters must match exactly, and blank lines
    are always kept. Adds ``n_lines``, the original line count, and ``removed_lines``. Each entry
    holds the zero-based line number, the matched line (the first exact occurrence, or else the
    earliest near duplicate) and their edit distance.

    Null text has no lines and stays null. Rows that share an id are ordered by content, so only one
    of several identical rows keeps its lines. Null ids sort last.
    """
    if not 0 <= 2 * max_edits < min_length:
        raise ValueError(
            "min_length must exceed twice max_edits, which cannot be negative"
        )
    keyed = frames.with_row_keys(documents)
    with frames.workspace(documents.sparkSession, "removed-lines") as persist_result:
        texts = keyed.select(*ROW_KEY, "text")
        removed_lines = persist_result(
            _find_lines_to_remove(texts, max_edits, min_length, tile_lines)
        )

    def rebuild_text(lines: Column) -> Column:
        line_numbers = F.sequence(F.lit(0), F.size(lines) - 1)
        retained_numbers = F.array_except(line_numbers, F.col("removed_lines.line_no"))
        deduplicated_text = F.array_join(
            F.transform(retained_numbers, lambda line_no: lines[line_no]), "\n"
        )
        n_lines = F.when(F.col("text") != "", F.size(lines)).otherwise(0).cast("long")
        return F.struct(
            F.coalesce(deduplicated_text, "text").alias("text"),
            n_lines.alias("n_lines"),
        )

    return (
        frames.join_on_row_key(keyed, removed_lines)
        .withColumn(
            "n_lines", F.explode(F.transform(F.array(_split_lines()), rebuild_text))
        )
        .withColumns(
            {"text": F.col("n_lines.text"), "n_lines": F.col("n_lines.n_lines")}
        )
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array()))
    )
