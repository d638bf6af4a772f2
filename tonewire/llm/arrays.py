"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time, regardless of Spark's batch size.
CHUNK_BYTES = 2 * 1024**2

# An odd constant with well-mixed bits (2**64 over the golden ratio), for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

HOT_KEY_THRESHOLD = 8
_SKEW_DETECTION_ROWS = 1_000_000


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group rows into slices totalling about ``target_size`` each, without splitting a row."""
    offsets = np.cumsum(sizes + 1) - sizes - 1
    starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string, or the element count of each list."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return sizes.fill_null(0).to_numpy().astype(np.int64)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_size: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slices_by_size(get_lengths(batch[column]), target_size)
        )


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes, and each text's start offset followed by the end offset."""
    texts = as_bytes(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Rebuild a binary array from the output of ``flatten_bytes``, without copying."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window starting at each position as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row sizes."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(sizes)[row_indices],
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > stops[:-1]
    return starts[is_new_span], stops[np.roll(is_new_span, -1)]


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values in order of first appearance; return codes and distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words with their row indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = pc.list_flatten(word_lists)
    row_indices = pc.list_parent_indices(word_lists)
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return words.filter(is_nonempty), row_indices.filter(is_nonempty).to_numpy()


def _compute_hot_key_salts(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    hot_keys = np.unique(
        sorted_keys[HOT_KEY_THRESHOLD:][
            sorted_keys[HOT_KEY_THRESHOLD:] == sorted_keys[:-HOT_KEY_THRESHOLD]
        ]
    )
    codes = pc.index_in(keys, pa.array(hot_keys)).fill_null(-1).to_numpy()
    hot_indices = np.flatnonzero(codes >= 0)
    salts = np.zeros(len(keys), np.int32)
    salts[hot_indices] = 1 + np.arange(len(hot_indices)) // HOT_KEY_THRESHOLD
    salts[hot_indices[np.unique(codes[hot_indices], return_index=True)[1]]] = -1
    return salts


def salt_hot_keys(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Add the ``lane`` salt column required by ``frames.salted_window``.

    Hot keys are detected in buffers of about a million rows. Rows get salt 0 unless more than
    ``HOT_KEY_THRESHOLD`` of them share a key. Those rows are already known to have a frequent key
    and need not be co-located, so they are spread across positive salts. Only the first row per hot
    key, with salt -1, joins the unsalted window partition to flag the key as hot for the rows
    there. Each window partition therefore receives at most a few rows per million.

    Salts depend on row order, so make the order deterministic first: a retried task must send each
    row to the same partition.
    """
    batches = iter(batches)
    for first_batch in batches:
        buffered = [first_batch]
        row_count = len(first_batch)
        while (
            row_count < _SKEW_DETECTION_ROWS
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            row_count += len(batch)
        table = pa.Table.from_batches(buffered)
        yield from table.append_column(
            "lane", [_compute_hot_key_salts(table[key].to_numpy())]
        ).to_batches()
