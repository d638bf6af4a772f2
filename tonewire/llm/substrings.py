"""Exact substring deduplication with sharded suffix arrays.

A *window* is any substring of the minimum length. Equal windows must land in the same suffix array:

1. Each window selects an *anchor* (minimizer), its short substring with the smallest hash. Equal
   windows have equal anchors, so a window whose anchor is unique in the corpus is not a duplicate.
2. The remaining windows get a *route*, a partition key derived from one location of their anchor.
   Adjacent windows of duplicated text usually share a route and are merged into one *passage*.
3. Identical passages are deduplicated, keeping the first. Each common anchor gets its own route,
   which is split using progressively more context until no route is skewed. After deduplication,
   text that is unique within its route cannot be a duplicate either, and is trimmed.
4. Tasks group whole routes into shards, build each shard's suffix array by external-memory induced
   sorting, and keep the earliest window in every run of suffixes with a window-length common prefix.

Anchor hashes only determine partitioning, so collisions affect performance but not correctness.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewire.execution import get_shuffle_partitions
from tonewire.llm import arrays, frames, spill
from tonewire.llm.frames import RANK, ROW_KEY, ROW_KEY_SCHEMA, TIE, materialize
from tonewire.llm.induced_sort import Block, sort_suffixes
from tonewire.operators.joins import lookup
from tonewire.sources import storage

_SPANS_SCHEMA = f"{ROW_KEY_SCHEMA}, start long, stop long"
_SPAN_COLUMNS = (*ROW_KEY, "start", "stop")

# Anchors in the same 16 kB block of a document share one location.
_PLACE_BITS = 14
_CACHED_WINDOWS = 2**15

# Sentinel anchor offset that marks windows already known to be duplicates.
_ECHO = 0xFFFF


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and spill settings. None of them affect the result.

    An anchor is common if it occurs more than ``common_anchor`` times or is a hot key within one
    task. Its route is skewed if it has more than ``crowded_route`` distinct passages. A shard ends
    at the next route boundary after reaching ``shard_bytes``. The sorter's queues and arrays spill
    to disk above ``queue_bytes`` and ``array_bytes``.
    """

    common_anchor: int = 256
    crowded_route: int = 1_024
    shard_bytes: int = 4 * 1024**2
    queue_bytes: int = spill.QUEUE_BYTES
    array_bytes: int = spill.ARRAY_BYTES


def _anchor_bytes(window: int) -> int:
    return 8 * min(4, max(1, window // 24))


def _find_anchor_positions(words: np.ndarray, window: int) -> np.ndarray:
    """Return each window's anchor position: the one with the smallest hash, leftmost on ties."""
    n_candidates = window - _anchor_bytes(window) + 1
    positions = np.empty(max(0, len(words) - n_candidates + 1), np.uint32)
    for start in range(0, len(positions), _CACHED_WINDOWS):
        hashes = (
            words[start : start + _CACHED_WINDOWS + n_candidates - 1]
            * arrays.HASH_MULTIPLIER
        )
        hashes.view(np.uint32)[::2] = np.arange(start, start + len(hashes))
        covered = 1
        while step := min(covered, n_candidates - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        positions[start : start + len(hashes)] = hashes
    return positions


def _flag_periodic_anchors(
    words: np.ndarray, anchors: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return a mask of anchors whose text equals the previous anchor's, as in periodic text."""
    matches = (
        np.flatnonzero((anchors[1:] == anchors[:-1]) & (sizes[1:] == sizes[:-1])) + 1
    )
    for step in range(0, sizes[matches].max(initial=0), 8):
        offset = np.minimum(step, sizes[matches] - 8)
        matches = matches[
            words[starts[matches] + offset] == words[starts[matches - 1] + offset]
        ]
    return np.bincount(matches, minlength=len(anchors)) > 0


def _extract_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per anchor. ``extent`` packs its windows' start and size and its own offset.

    Periodic text has an anchor in every period, so consecutive repeats are merged into one row.
    """
    for chunk in arrays.iter_chunks(batches):
        data, offsets = arrays.flatten_bytes(chunk["text"])
        words = arrays.sliding_uint64(data)
        window_anchors = _find_anchor_positions(words, window)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(window_anchors)] = window_anchors[1:] != window_anchors[:-1]
        is_boundary[offsets] = is_boundary[
            np.maximum(offsets[:-1], offsets[1:] - window + 1)
        ] = True
        bounds = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
        valid = bounds[:-1] + window <= offsets[rows + 1]
        rows, starts, sizes = (
            rows[valid],
            bounds[:-1][valid],
            np.diff(bounds)[valid] + window - 1,
        )
        positions = window_anchors[starts].astype(np.int64)
        anchors = np.zeros(len(positions), np.uint64)
        for step in range(0, _anchor_bytes(window), 8):
            anchors = (
                anchors ^ anchors >> 29 ^ words[positions + step]
            ) * arrays.HASH_MULTIPLIER
        is_periodic = _flag_periodic_anchors(words, anchors, starts, sizes)
        new_run = ~(is_periodic & np.roll(is_periodic, 1)) | (rows != np.roll(rows, 1))
        new_run[:: _ECHO // (2 * window)] = True
        sizes = (starts + sizes)[np.roll(new_run, -1)] - starts[new_run]
        extents = (starts - offsets[rows]) << 32 | np.where(
            is_periodic, _ECHO, positions - starts
        )
        columns = {
            "anchor": anchors[new_run].view(np.int64),
            "extent": extents[new_run] | sizes << 16,
        }
        yield pa.record_batch(
            {name: chunk[name].take(rows[new_run]) for name in ROW_KEY} | columns
        )


def _route_anchors(
    texts: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Return each document's repeated ``anchors`` with their routes, sorted by position."""
    schema = f"{ROW_KEY_SCHEMA}, anchor long, extent long, lane int"
    anchors = texts.sortWithinPartitions(*ROW_KEY).mapInArrow(
        lambda batches: arrays.salt_hot_keys(
            _extract_anchors(window, batches), "anchor"
        ),
        schema,
    )
    by_anchor, is_hot_key = frames.salted_window("anchor")
    location = F.xxhash64(*ROW_KEY, F.shiftright("extent", 32 + _PLACE_BITS))
    frequency = F.count("*").over(by_anchor)
    min_location = F.min(location).over(by_anchor)
    anchor_stats = anchors.withColumns(
        {"crowded": is_hot_key, "uses": frequency, "home": min_location}
    )
    is_common = F.col("crowded") | (F.col("uses") > sharding.common_anchor)
    route = F.when(is_common, F.col("anchor")).otherwise(F.col("home"))
    entry = F.struct("extent", route.alias("route"), is_common.alias("common"))
    repeated = anchor_stats.filter(is_common | (F.col("uses") > 1))
    return repeated.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(entry)).alias("anchors")
    )


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per passage, with a null ``passage`` for later duplicates within a chunk."""
    for chunk in arrays.iter_chunks(batches):
        rows, _ = arrays.expand_indices(arrays.get_lengths(chunk["anchors"]))
        fields = pc.list_flatten(chunk["anchors"]).flatten()
        extents, routes, is_common = (
            field.to_numpy(zero_copy_only=False) for field in fields
        )
        starts = extents >> 32
        stops = starts + (extents >> 16 & 0xFFFF)
        is_periodic = extents & 0xFFFF == _ECHO
        new_run = (is_standalone := is_common | is_periodic) | np.roll(is_standalone, 1)
        new_run[0] = True
        new_run[1:] |= (rows[1:] != rows[:-1]) | (routes[1:] != routes[:-1])
        new_run[1:] |= starts[1:] != stops[:-1] - window + 1
        rows, starts, stops = (
            rows[new_run],
            starts[new_run],
            stops[np.roll(new_run, -1)],
        )
        texts = arrays.as_bytes(chunk["text"]).to_pylist()
        seen, passages = set(), []
        for row, start, stop, is_repeat in np.stack(
            [rows, starts, stops, is_periodic[new_run]], 1
        ).tolist():
            passage = None if is_repeat else texts[row][start:stop]
            passages.append(None if passage in seen else passage)
            seen.add(passage)
        yield pa.record_batch(
            {
                **{name: chunk[name].take(rows) for name in ROW_KEY},
                "start": starts,
                "stop": stops,
                "route": routes[new_run],
                "core": pa.array(
                    starts + (extents[new_run] & 0xFFFF), mask=~is_common[new_run]
                ),
                "passage": pa.array(passages, pa.binary()),
            }
        )


def _split_routes(
    passages: DataFrame, window: int, core_bytes: int, extra_bytes: int
) -> DataFrame:
    """Re-key windows by extending the hashed core by ``extra_bytes``, leftwards where possible."""
    start = F.col("start")
    stop = F.col("stop")
    core = F.col("core")

    def make_split(*bounds: Column) -> Column:
        return F.struct(
            *[bound.alias(name) for bound, name in zip(bounds, ("first", "last", "at"))]
        )

    def slice_passage(offset: Column, size: Column) -> Column:
        return F.col("passage").substr(
            (offset - start + 1).cast("int"), size.cast("int")
        )

    left = make_split(
        start, F.least(stop, core - extra_bytes + window), core - extra_bytes
    )
    right = make_split(F.greatest(start, core - extra_bytes + 1), stop, core)
    first, last = F.col("first"), F.col("last")
    splits = passages.select("*", F.inline(F.array(left, right))).filter(
        last - first >= window
    )
    route = F.xxhash64(slice_passage(F.col("at"), F.lit(core_bytes + extra_bytes)))
    columns = (*ROW_KEY, first, last, route, "at", slice_passage(first, last - first))
    return splits.select(*columns).toDF(*passages.columns)


def _rebalance_passages(
    passages: DataFrame, window: int, crowded_route: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of passages, with later duplicates set to null and skewed routes split."""
    position = F.struct(*ROW_KEY, "start")
    has_text = F.col("passage").isNotNull()
    core_bytes = _anchor_bytes(window)
    columns = passages.columns
    while True:
        passages = materialize(passages, "passages")
        yield passages.filter(~has_text)
        hashed = passages.filter(has_text).withColumn(
            "digest", F.unhex(F.sha2("passage", 256))
        )
        text_if_first = F.when(F.col("earliest") == position, F.col("passage"))
        deduped = frames.with_earliest(hashed, "digest", position).withColumn(
            "passage", text_if_first
        )
        passages = materialize(deduped.select(columns), "passages")
        is_splittable = has_text & F.col("core").isNotNull()
        route_counts = passages.filter(is_splittable).groupBy("route").count()
        skewed_routes = materialize(
            route_counts.filter(F.col("count") > crowded_route), "crowded"
        )
        if core_bytes == window or skewed_routes.isEmpty():
            yield passages
            return
        passages = lookup(passages, skewed_routes, "route", position)
        needs_split = is_splittable & F.col("count").isNotNull()
        yield passages.filter(~needs_split).select(columns)
        extra_bytes = (window - core_bytes + 1) // 2
        passages = _split_routes(
            passages.filter(needs_split).select(columns),
            window,
            core_bytes,
            extra_bytes,
        )
        core_bytes += extra_bytes


def _find_repeated_hash_positions(
    data: np.ndarray, routes: np.ndarray, size: int
) -> np.ndarray:
    """Flag offsets whose hash of ``size`` bytes (a power of two >= 8) repeats within a route."""
    hashes = arrays.sliding_uint64(data) * arrays.HASH_MULTIPLIER
    covered = 8
    while covered < size:
        hashes ^= hashes >> 29
        hashes = hashes[:-covered] * arrays.HASH_MULTIPLIER + hashes[covered:]
        covered = 2 * covered
    offset_mask = np.uint64(2 ** len(data).bit_length() - 1)
    hashes = (
        hashes ^ routes[: len(hashes)].view(np.uint64)
    ) * arrays.HASH_MULTIPLIER & ~offset_mask
    hashes |= np.arange(len(hashes), dtype=np.uint64)
    hashes.sort()
    same_hash = hashes[1:] ^ hashes[:-1] <= offset_mask
    is_repeat = np.zeros(len(data), bool)
    is_repeat[
        hashes[np.append(same_hash, False) | np.append(False, same_hash)] & offset_mask
    ] = True
    return is_repeat


def _trim_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Trim passages, sorted by route, to the segments that may still contain a duplicate.

    A window repeats only if all its n-grams do. A chunk's first and last routes may continue in
    another chunk, so they are not trimmed.
    """
    ngram_size = 2 ** (window.bit_length() - 1)
    for chunk in arrays.iter_chunks(batches, "passage"):
        data, offsets = arrays.flatten_bytes(chunk["passage"])
        routes = np.repeat(chunk["route"].to_numpy(), np.diff(offsets))
        is_candidate = (
            _find_repeated_hash_positions(data, routes, ngram_size)
            | (routes == routes[0])
            | (routes == routes[-1])
        )
        is_candidate[offsets[1:, None] - np.arange(1, ngram_size)] = False
        starts, stops = arrays.find_true_runs(is_candidate)
        sizes = stops - starts + ngram_size - 1
        starts = starts[sizes >= window]
        sizes = sizes[sizes >= window]
        rows = offsets.searchsorted(starts, "right") - 1
        segment_idx, byte_idx = arrays.expand_indices(sizes)
        trimmed = arrays.unflatten_bytes(
            data[starts[segment_idx] + byte_idx], arrays.sizes_to_offsets(sizes)
        )
        yield pa.record_batch(
            {
                **{name: chunk[name].take(rows) for name in (*ROW_KEY, "route")},
                "start": chunk["start"].to_numpy()[rows] + starts - offsets[rows],
                "passage": trimmed,
            }
        )


def _assign_shard_ids(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple]:
    shard_id, n_bytes, last_route = 0, 0, None
    for batch in arrays.iter_chunks(batches, "passage"):
        routes = batch["route"].to_numpy()
        if n_bytes >= shard_bytes and (
            split := routes.searchsorted(last_route, "right")
        ) < len(routes):
            yield shard_id, batch[:split]
            shard_id = shard_id + 1
            n_bytes = 0
            batch = batch[split:]
        yield shard_id, batch
        n_bytes = n_bytes + arrays.get_lengths(batch["passage"]).sum()
        last_route = routes[-1]


def _find_duplicate_window_starts(
    suffixes: Iterable[Block], is_window: np.ndarray, window: int
) -> Iterator:
    """Yield all but the earliest window start in each suffix array run of equal windows."""
    carry = np.empty(0, np.int64)
    for positions, lcp in suffixes:
        run_ids = np.cumsum(lcp < window)
        valid = is_window[positions]
        starts = np.concatenate([carry, positions[valid]])
        start_run_ids = np.concatenate([np.zeros_like(carry), run_ids[valid]])
        earliest = np.full(run_ids[-1] + 1, len(is_window))
        np.minimum.at(earliest, start_run_ids, starts)
        yield starts[starts != earliest[start_run_ids]]
        carry = earliest[-1:][earliest[-1:] < len(is_window)]


def _find_shard_repeats(
    passages: Iterable[pa.RecordBatch], folder: spill.SpillFolder, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans. Passages must be in corpus order within each route."""
    (flags_name, flags_file), (index_name, index_file) = (
        folder.create(),
        folder.create(),
    )

    def iter_passage_bytes() -> Iterator[np.ndarray]:
        for batch in passages:
            data, offsets = arrays.flatten_bytes(batch["passage"])
            positions = [batch[name].to_numpy() for name in (*ROW_KEY, "start")]
            index_file.write(
                np.column_stack([flags_file.tell() + offsets[:-1], *positions]).ravel()
            )
            ends = np.repeat(offsets[1:], np.diff(offsets))
            flags_file.write(
                (np.arange(window, window + len(data)) <= ends).view(np.uint8)
            )
            yield data

    with flags_file, index_file:
        suffixes = sort_suffixes(iter_passage_bytes(), folder, window)
    is_window = folder.mapped(flags_name, bool)
    index = folder.mapped(index_name, np.int64)
    is_repeat = folder.zeros(len(is_window), bool)
    for starts in _find_duplicate_window_starts(suffixes, is_window, window):
        is_repeat[starts] = True
    shard_offsets, ranks, ties, doc_offsets = index.reshape(-1, 4).T
    for chunk_start in range(0, len(is_repeat), arrays.CHUNK_BYTES):
        starts, stops = arrays.find_true_runs(
            is_repeat[chunk_start : chunk_start + arrays.CHUNK_BYTES]
        )
        passage_idx = shard_offsets.searchsorted(chunk_start + starts, "right") - 1
        shift = chunk_start + doc_offsets[passage_idx] - shard_offsets[passage_idx]
        spans = {"start": starts + shift, "stop": stops + shift + window - 1}
        yield pa.record_batch(
            {RANK: ranks[passage_idx], TIE: ties[passage_idx], **spans}
        )


def _process_shards(
    spill_uri: str,
    window: int,
    sharding: ShardingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shards = _assign_shard_ids(_trim_passages(batches, window), sharding.shard_bytes)
    for _, shard_batches in groupby(shards, itemgetter(0)):
        with spill.SpillFolder(
            spill_uri, sharding.queue_bytes, sharding.array_bytes
        ) as folder:
            yield from _find_shard_repeats(
                map(itemgetter(1), shard_batches), folder, window
            )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted ``spans`` array per document."""
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy(*ROW_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    spark = texts.sparkSession
    anchors = materialize(_route_anchors(texts, window, sharding), "anchors")
    schema = f"{_SPANS_SCHEMA}, route long, core long, passage binary"
    with_anchors = texts.join(
        anchors.hint("merge"), list(ROW_KEY)
    ).sortWithinPartitions(*ROW_KEY)
    extracted = with_anchors.mapInArrow(partial(_extract_passages, window), schema)
    passages = reduce(
        DataFrame.union, _rebalance_passages(extracted, window, sharding.crowded_route)
    )
    spill_uri = storage.get_absolute_uri(
        spark, storage.create_scratch_folder(spark, "spill")
    )
    shard_spans = (
        passages.filter(F.col("passage").isNotNull())
        .repartition(get_shuffle_partitions(spark), "route")
        .sortWithinPartitions("route", *ROW_KEY, "start")
        .mapInArrow(
            partial(_process_shards, spill_uri, window, sharding), _SPANS_SCHEMA
        )
    )
    known_duplicates = passages.filter(F.col("passage").isNull()).select(*_SPAN_COLUMNS)
    return _merge_spans(shard_spans.union(known_duplicates))


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 100,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that also occurs earlier.

    An earlier occurrence starts in a document with a smaller id, or at a lower offset in the same
    document. Matches may overlap, never cross documents, and are computed on the original input.
    Adds ``spans`` (the removed half-open byte ranges), ``n_bytes``, ``n_removed`` and
    ``kept_bytes``, the remaining text, which is binary because a span may end inside a character.

    Null text is treated as empty. Rows with the same id are ordered by content, so one of several
    identical rows keeps its text. Null ids sort last.
    """
    if not 8 <= min_bytes < 2**15:
        raise ValueError(
            f"min_bytes must be at least 8 and below {2**15}, got {min_bytes}"
        )
    keyed = frames.with_row_keys(documents)
    with frames.workspace(documents.sparkSession, "repeats") as persist:
        repeats = persist(
            _find_repeated_spans(keyed.select(*ROW_KEY, "text"), min_bytes, sharding)
        )

    text = F.coalesce("text", F.lit(""))
    spans = F.col("spans")
    size = F.col("n_bytes")

    def remove_spans(data: Column) -> Column:
        segments = F.zip_with(
            F.array_prepend(spans["stop"], 0),
            F.array_append(spans["start"], size),
            lambda start, stop: data.substr(
                (start + 1).cast("int"), (stop - start).cast("int")
            ),
        )
        return F.array_join(segments.cast("array<string>"), "").cast("binary")

    # Bind the bytes to a lambda argument so they are evaluated once rather than once per span.
    return (
        frames.join_on_row_key(keyed, repeats)
        .withColumn("spans", F.coalesce(spans, F.array()))
        .withColumn("n_bytes", F.octet_length(text).cast("long"))
        .withColumn(
            "kept_bytes", F.transform(F.array(text.cast("binary")), remove_spans)[0]
        )
        .withColumn("n_removed", size - F.length("kept_bytes"))
    )
