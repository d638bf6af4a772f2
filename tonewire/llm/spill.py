"""Arrays and priority queues that spill to disk when they exceed a task's memory budget."""

import uuid
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyarrow import fs

QUEUE_BYTES = 24 * 1024**2
ARRAY_BYTES = 96 * 1024**2

_TUPLE_BYTES = 16
_EMPTY_TUPLES = np.empty((0, 2), np.int64)


class SpillFolder:
    """A spill directory for one task attempt, created under ``parent_uri`` and deleted on exit.

    Each queue keeps about ``queue_bytes`` in memory, and all arrays share ``array_bytes``. On
    storage that cannot be memory-mapped, such as an object store, only the queues spill.
    """

    def __init__(
        self,
        parent_uri: str,
        queue_bytes: int = QUEUE_BYTES,
        array_bytes: int = ARRAY_BYTES,
    ):
        self.queue_bytes = queue_bytes
        self._left_for_arrays = array_bytes
        self._files, root = fs.FileSystem.from_uri(
            parent_uri.replace("s3a://", "s3://", 1)
        )
        self._mappable = isinstance(self._files, fs.LocalFileSystem)
        self._path = f"{root}/{uuid.uuid4().hex}"
        self._names = (f"{self._path}/{file_id}" for file_id in count())

    def __enter__(self) -> "SpillFolder":
        self._files.create_dir(self._path)
        return self

    def __exit__(self, *_) -> None:
        self._files.delete_dir(self._path)

    def zeros(self, size: int, dtype: type) -> np.ndarray:
        required_bytes = size * np.dtype(dtype).itemsize
        if self._mappable and required_bytes > self._left_for_arrays:
            return np.asarray(np.memmap(next(self._names), dtype, "w+", shape=size))
        self._left_for_arrays -= required_bytes
        return np.zeros(size, dtype)

    def create(self) -> tuple[str, pa.NativeFile]:
        path = next(self._names)
        return path, self._files.open_output_stream(path)

    def mapped(self, path: str, dtype: type) -> np.ndarray:
        with (
            pa.memory_map(path) if self._mappable else self._files.open_input_file(path)
        ) as file:
            return np.frombuffer(file.read_buffer(), dtype)

    def tuples(self, path: str, offset: int, num_tuples: int) -> np.ndarray:
        with self._files.open_input_file(path) as file:
            data = file.read_at(num_tuples * _TUPLE_BYTES, offset * _TUPLE_BYTES)
        return np.frombuffer(data, np.int64).reshape(-1, 2)

    def discard(self, path: str) -> None:
        self._files.delete_file(path)


def _concat_and_sort(parts: list[np.ndarray], kind: str = "stable") -> np.ndarray:
    """Concatenate and sort by key. The stable sort merges presorted parts in linear time."""
    tuples = np.concatenate(parts)
    return tuples.take(np.argsort(tuples[:, 0], kind=kind), axis=0)


class _SortedRun:
    """A sorted run of tuples: those ``loaded`` in memory, followed by any blocks still on disk."""

    def __init__(
        self, loaded: np.ndarray, unread_blocks: Iterator[np.ndarray] | None = None
    ):
        self.loaded = loaded
        self._unread = unread_blocks or iter(())

    def take_through(self, max_key: int) -> np.ndarray:
        stop = self.loaded[:, 0].searchsorted(max_key, "right")
        prefix, self.loaded = self.loaded[:stop], self.loaded[stop:]
        if not len(self.loaded):
            self.loaded = next(self._unread, _EMPTY_TUPLES)
        return prefix


class DiskPriorityQueue:
    """An external-memory priority queue of ``(key, value)`` tuples, pushed and popped in batches.

    Pushed tuples are sorted into runs, and runs of similar size are merged. When they exceed the
    memory budget, they are spilled to disk as a single run, which is read back one block at a time.
    """

    def __init__(self, folder: SpillFolder):
        self._folder = folder
        self._capacity = folder.queue_bytes // _TUPLE_BYTES
        self._block = max(16, self._capacity // 192)
        self._head = _EMPTY_TUPLES
        self._inbox: list[np.ndarray] = []
        self._waiting = 0
        self._in_memory: list[_SortedRun] = []
        self._on_disk: list[_SortedRun] = []

    def push(self, tuples: np.ndarray) -> None:
        if (
            len(self._head)
            and (belongs_in_head := tuples[:, 0] < self._head[-1, 0]).any()
        ):
            self._head = _concat_and_sort(
                [self._head, tuples.compress(belongs_in_head, axis=0)]
            )
            tuples = tuples.compress(~belongs_in_head, axis=0)
        self._inbox.append(tuples)
        self._waiting += len(tuples)
        if self._waiting > self._capacity // 8:
            self._sort_inbox()

    def peek(self, limit: int) -> np.ndarray:
        """Return up to ``limit`` smallest tuples in key order; empty only if the queue is empty."""
        if not len(self._head):
            self._refill_head()
        return self._head[:limit]

    def pop(self, num_tuples: int) -> None:
        """Remove the first ``num_tuples`` tuples returned by the last ``peek``."""
        self._head = self._head[num_tuples:]

    def _refill_head(self) -> None:
        self._sort_inbox()
        if runs := self._in_memory + self._on_disk:
            max_key = min(run.loaded[: self._block][-1, 0] for run in runs)
            self._head = _concat_and_sort([run.take_through(max_key) for run in runs])
            self._in_memory = [run for run in self._in_memory if len(run.loaded)]
            self._on_disk = [run for run in self._on_disk if len(run.loaded)]

    def _sort_inbox(self) -> None:
        if not self._waiting:
            return
        parts = [_concat_and_sort(self._inbox, "quicksort")]
        run_size = self._waiting
        self._inbox, self._waiting = [], 0
        should_spill = (
            run_size + sum(len(run.loaded) for run in self._in_memory) > self._capacity
        )
        while self._in_memory and (
            should_spill or len(self._in_memory[-1].loaded) <= run_size
        ):
            parts.append(self._in_memory.pop().loaded)
            run_size += len(parts[-1])
        run = _concat_and_sort(parts) if len(parts) > 1 else parts[0]
        if should_spill:
            path, file = self._folder.create()
            with file:
                file.write(run)
            blocks = self._read_blocks(path, run_size)
            self._on_disk.append(_SortedRun(next(blocks), blocks))
        else:
            self._in_memory.append(_SortedRun(run))

    def _read_blocks(self, path: str, run_size: int) -> Iterator[np.ndarray]:
        for offset in range(0, run_size, self._block):
            yield self._folder.tuples(path, offset, self._block)
        self._folder.discard(path)
