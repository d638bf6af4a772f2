"""Batch serialization of terms for shuffles between text and vocabulary partitions.

One row per term takes several times the size of the term and its vector, and must be sorted after
the shuffle. Instead, the vocabulary is hash-partitioned into *buckets*, and each task packs its
data for a bucket into one row, a *parcel*. The hash is only used for partitioning; within a bucket,
terms are compared as strings.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_SIZE_BYTES = 4


def join_terms(terms_col: str) -> Column:
    """Join an array of terms into one binary value. The inverse is ``split``."""
    separator = F.lit(_SEPARATOR).cast("string")
    return F.call_function("array_join", F.col(terms_col), separator).cast("binary")


def split(values: pa.Array) -> pa.ListArray:
    return pc.split_pattern(values, _SEPARATOR).cast(pa.list_(pa.string()))


def hash_terms(terms: pa.Array) -> np.ndarray:
    return pd.util.hash_array(terms.to_numpy(zero_copy_only=False), categorize=False)


def gathered(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Coalesce batches in order into tables of at least ``size`` bytes. The last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compress(data: pa.Buffer) -> bytes:
    return len(data).to_bytes(_SIZE_BYTES) + pa.compress(data, "zstd", asbytes=True)


def _decompress(data: bytes) -> bytes:
    size = int.from_bytes(data[:_SIZE_BYTES])
    return pa.decompress(data[_SIZE_BYTES:], size, "zstd", asbytes=True)


def _compress_byte_planes(values: np.ndarray) -> bytes:
    """Compress each byte plane separately: all first bytes, then all second bytes, and so on.

    This makes float exponents compress well, and unused bytes take almost no space.
    """
    planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.copy()
    parts = [_compress(pa.py_buffer(plane)) for plane in planes]
    return b"".join(len(part).to_bytes(_SIZE_BYTES) + part for part in parts)


def _decompress_byte_planes(data: bytes) -> bytes:
    planes, stop = [], 0
    while stop < len(data):
        start = stop + _SIZE_BYTES
        stop = start + int.from_bytes(data[stop:start])
        planes.append(np.frombuffer(_decompress(data[start:stop]), np.uint8))
    return np.column_stack(planes).tobytes()


def _group_by_target(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct targets, the indices that sort rows by target, and the group offsets."""
    # Downcast so that NumPy can use a linear-time radix sort.
    targets = targets.astype(np.min_scalar_type(targets.max(initial=0)))
    order = np.argsort(targets, kind="stable")
    distinct, starts = np.unique(targets[order], return_index=True)
    return distinct.astype(np.int32), order, np.append(starts, len(order))


def pack(
    target_col: str, targets: np.ndarray, terms: pa.Array, **arrays: np.ndarray
) -> pa.Table:
    """Serialize terms into one parcel per distinct target, keyed by ``target_col``.

    ``targets`` and all ``arrays`` have one row per term. All other output columns are binary.
    """
    distinct, order, offsets = _group_by_target(targets)
    grouped = pa.ListArray.from_arrays(offsets, terms.cast(pa.binary()).take(order))
    packed = {
        "terms": [_compress(v.as_buffer()) for v in pc.binary_join(grouped, _SEPARATOR)]
    }
    for name, array in arrays.items():
        ordered = array.take(order, axis=0)
        packed[name] = [
            _compress_byte_planes(ordered[start:stop])
            for start, stop in pairwise(offsets)
        ]
    columns = {name: pa.array(values, pa.binary()) for name, values in packed.items()}
    return pa.table({target_col: distinct} | columns)


def unpack_terms(parcels: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the parcels' terms as one flat array, and the number of terms in each parcel."""
    term_lists = split(
        pa.array([_decompress(v.as_py()) for v in parcels["terms"]], pa.binary())
    )
    return term_lists.flatten(), pc.list_value_length(term_lists).to_numpy()


def unpack_numbers(
    column: Iterable[pa.BinaryScalar], dtype: type, width: int
) -> np.ndarray:
    """Deserialize a numeric parcel column, with one row per term returned by ``unpack_terms``."""
    data = b"".join(_decompress_byte_planes(value.as_py()) for value in column)
    return np.frombuffer(data, dtype).reshape(-1, width)


def pack_rows(target_col: str, targets: np.ndarray, table: pa.Table) -> pa.Table:
    """Like ``pack``, for any table. Serialize each target's rows into the ``rows`` column."""
    distinct, order, offsets = _group_by_target(targets)
    table, packed = table.combine_chunks(), []
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for start, stop in pairwise(offsets):
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, table.schema, options=options) as writer:
            writer.write_table(table.take(order[start:stop]))
        packed.append(stream.getvalue().to_pybytes())
    return pa.table({target_col: distinct, "rows": pa.array(packed, pa.binary())})


def unpack_rows(parcels: pa.Table) -> list[pa.Table]:
    return [
        pa.ipc.open_stream(value.as_buffer()).read_all() for value in parcels["rows"]
    ]
