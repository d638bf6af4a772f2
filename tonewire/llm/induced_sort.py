"""External-memory induced suffix sorting, based on Bingmann, Fischer and Osipov (2013).

The order of all suffixes is induced from that of the leftmost S-type (LMS) suffixes, which start
at the text's local minima (``valleys``). An ascending pass pops suffixes from a priority queue and
pushes their L-type (larger) predecessors; a descending pass does the same for S-type (smaller)
ones. LMS suffixes are sorted recursively, using a reduced text that has one symbol per LMS
substring and is at most half as long.

Suffixes are stored only as tuples in disk-backed queues, each with a longest common prefix (LCP)
value. A tuple's sort key is its slot (its symbol and repeat count) and the rank of its inducer.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tonewire.llm.arrays import expand_indices, sizes_to_offsets
from tonewire.llm.spill import DiskPriorityQueue, SpillFolder

# Start positions in sorted order, and each suffix's LCP with the previous one, in bytes.
Block = tuple[np.ndarray, np.ndarray]

_UP, _DOWN = 1, -1
_RANK_BITS, _COMMON_BITS = 31, 16
MAX_TEXT_BYTES = 2**_RANK_BITS - 2
MAX_COMMON = 2**_COMMON_BITS - 1

_SCAN = 2**15

# Above this range length, comparing suffix bytes directly is cheaper than a range minimum query.
_LONGEST_RANGE = 2_048


def _iter_scan_slices(size: int) -> Iterator[slice]:
    return (slice(start, min(start + _SCAN, size)) for start in range(0, size, _SCAN))


def _build_tuples(
    slots: np.ndarray, ranks: np.ndarray, positions: np.ndarray, lcp
) -> np.ndarray:
    tuples = np.empty((len(slots), 2), np.int64)
    tuples[:, 0] = slots << _RANK_BITS | ranks
    tuples[:, 1] = positions << _COMMON_BITS | lcp
    return tuples


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    # Process the ranges right to left so ``reduceat`` does not also reduce the gaps between them.
    order = np.argsort(starts, kind="stable")[::-1]
    bounds = np.column_stack([starts[order], stops[order]]).ravel()
    minima = np.empty(len(order), values.dtype)
    minima[order] = np.minimum.reduceat(values[: stops.max() + 1], bounds)[::2]
    return minima


class _Level:
    """The text at one recursion level.

    ``bounds`` holds the starting rank of each symbol's bucket. ``offsets`` maps each position to
    its byte offset in the original text, and is None at the top level.
    """

    def __init__(
        self,
        folder: SpillFolder,
        symbols: np.ndarray,
        bounds: np.ndarray,
        offsets: np.ndarray | None,
    ):
        self.symbols, self.size = symbols, len(symbols)
        self._bounds, self._offsets = bounds, offsets
        self.empty_suffix = _build_tuples(np.array([-1]), 0, np.array([self.size]), 0)
        self.code_bits = len(bounds).bit_length()
        # Length of the run of equal symbols ending before each position; negative for S-type runs.
        self._runs = folder.zeros(self.size + 1, np.int32)
        lms_positions = folder.zeros(self.size // 2 + 1, np.int32)
        lms_count = 0
        last_change = 0
        prev_is_l_type = False
        for start in range(0, self.size, _SCAN):
            diffs = np.diff(symbols[start : start + _SCAN + 1].astype(np.int32))
            change_indices = np.flatnonzero(diffs)
            changes = np.append(last_change, change_indices + start + 1)
            is_l_type = np.append(prev_is_l_type, diffs[change_indices] < 0)
            self._runs[changes[1:]] = np.diff(changes) * np.where(
                is_l_type[1:], _UP, _DOWN
            )
            new_lms = changes[:-1][is_l_type[:-1] & ~is_l_type[1:]]
            lms_positions[lms_count : lms_count + len(new_lms)] = new_lms
            lms_count = lms_count + len(new_lms)
            last_change = changes[-1]
            prev_is_l_type = is_l_type[-1]
        self._runs[self.size] = self.size - last_change
        lms_positions[lms_count] = self.size
        self.valley_count = lms_count
        self.valleys = lms_positions[: lms_count + 1]

    def byte_at(self, positions: np.ndarray) -> np.ndarray:
        return positions if self._offsets is None else self._offsets.take(positions)

    def bucket_edge(
        self, positions: np.ndarray, direction: int, far: bool
    ) -> np.ndarray:
        """Return the start rank of each position's bucket in pass order, or the end if ``far``."""
        use_upper = (direction == _UP) == far
        edge = (
            self._bounds[int(use_upper) :]
            .take(self.symbols.take(positions))
            .astype(np.int64)
        )
        return edge if direction == _UP else self.size - edge

    def induce_from(
        self, block: np.ndarray, first_rank: int, direction: int, max_lcp: int
    ) -> tuple:
        """Return the number of leading tuples whose rank is final, and the tuples they induce.

        A tuple is final if nothing induced by the block sorts before it. It induces the entire
        run of equal symbols to its left at once, if the run's type matches this pass.
        """
        positions = block[:, 1] >> _COMMON_BITS
        runs = self._runs.take(positions) * direction
        inducers = np.flatnonzero(runs > 0)
        stops = positions.take(inducers)
        slots = 2 * self.bucket_edge(stops - 1, direction, far=False)
        num_final = block[:, 0].searchsorted(
            slots.min(initial=2 * self.size) + 1 << _RANK_BITS
        )
        final = slice(inducers.searchsorted(num_final))
        inducers = inducers[final]
        stops = stops[final]
        slots = slots[final]
        repeats = 0
        if runs[:num_final].max() > 1:
            run_indices, repeats = expand_indices(runs.take(inducers))
            inducers = inducers.take(run_indices)
            stops = stops.take(run_indices)
            slots = slots.take(run_indices)
        starts = stops - (repeats + 1)
        lcp = np.minimum(self.byte_at(stops) - self.byte_at(starts), max_lcp)
        return num_final, _build_tuples(
            slots + 2 * repeats, inducers + first_rank, starts, lcp
        )

    def stretch_codes(self, lms_indices: np.ndarray, depths: range) -> np.ndarray:
        """Bit-pack the symbols at ``depths`` of each given LMS substring into a sort key.

        A substring runs from one LMS position through the next. One that has ended sorts after
        one that continues, whereas the end of the text sorts first.
        """
        starts = self.valleys.take(lms_indices)
        ends = self.valleys.take(lms_indices + 1)
        codes = np.zeros(len(lms_indices), np.int64)
        for positions in (starts + np.int64(depth) for depth in depths):
            code = (self.symbols.take(positions, mode="clip") + np.int64(1)) * (
                positions < self.size
            )
            codes = codes << self.code_bits | np.where(
                positions > ends, 2**self.code_bits - 1, code
            )
        return codes


def _find_group_starts(
    keys: np.ndarray, offset: int, prev_group: tuple[int, int]
) -> np.ndarray:
    """Return the start index of each sorted key's group, with indices counted from ``offset``."""
    prev_key, prev_start = prev_group
    is_group_start = np.diff(keys, prepend=prev_key) != 0
    return np.maximum.accumulate(
        np.where(is_group_start, np.arange(offset, offset + len(keys)), prev_start)
    )


def _rank_lms_substrings(level: _Level, folder: SpillFolder) -> np.ndarray:
    """Return each LMS substring's rank, defined as the number of smaller LMS substrings.

    Each round uses a queue to sort by the current rank and as many further symbols as fit in a key.
    """
    ranks = folder.zeros(level.valley_count, np.int32)
    queue = DiskPriorityQueue(folder)
    depths = range(63 // level.code_bits)
    end_code = 2**level.code_bits - 1
    step = (63 - len(ranks).bit_length()) // level.code_bits
    for chunk in _iter_scan_slices(len(ranks)):
        lms_indices = np.arange(chunk.start, chunk.stop)
        queue.push(
            np.column_stack([level.stretch_codes(lms_indices, depths), lms_indices])
        )
    while len(queue.peek(1)):
        packed_bits = len(depths) * level.code_bits
        depths = range(depths.stop, depths.stop + step)
        next_queue = DiskPriorityQueue(folder)
        num_popped = 0
        prev_key_group = (-1, 0)
        prev_rank_group = (-1, 0)
        while len(block := queue.peek(_SCAN)):
            queue.pop(len(block))
            (keys, lms_indices), old_ranks = block.T, block[:, 0] >> packed_bits
            key_starts = _find_group_starts(keys, num_popped, prev_key_group)
            rank_starts = _find_group_starts(old_ranks, num_popped, prev_rank_group)
            ranks[lms_indices] = new_ranks = old_ranks + key_starts - rank_starts
            has_more = keys & end_code != end_code
            codes = level.stretch_codes(lms_indices[has_more], depths)
            next_keys = new_ranks[has_more] << step * level.code_bits | codes
            next_queue.push(np.column_stack([next_keys, lms_indices[has_more]]))
            num_popped += len(block)
            prev_key_group = (keys[-1], key_starts[-1])
            prev_rank_group = (old_ranks[-1], rank_starts[-1])
        queue = next_queue
    return ranks


def _build_reduced_level(level: _Level, folder: SpillFolder) -> _Level:
    """Build the reduced text, with one order-preserving symbol per LMS substring."""
    symbols = _rank_lms_substrings(level, folder)
    size = level.valley_count
    dense_ranks, bounds, offsets = (folder.zeros(size + 1, np.int32) for _ in range(3))
    for chunk in _iter_scan_slices(size):
        dense_ranks[symbols[chunk]] = 1
    dense_ranks[size], num_distinct = 1, 0
    for chunk in _iter_scan_slices(size + 1):
        offsets[chunk] = level.byte_at(level.valleys[chunk])
        used_ranks = np.flatnonzero(dense_ranks[chunk]) + chunk.start
        dense_ranks[used_ranks] = np.arange(
            num_distinct, num_distinct + len(used_ranks)
        )
        bounds[dense_ranks[used_ranks]], num_distinct = used_ranks, num_distinct + len(
            used_ranks
        )
    for chunk in _iter_scan_slices(size):
        symbols[chunk] = dense_ranks[symbols[chunk]]
    return _Level(folder, symbols, bounds[:num_distinct], offsets)


class _InducedSorter:
    def __init__(self, folder: SpillFolder, padded_text: np.ndarray, max_lcp: int):
        self._folder = folder
        self._cap = max_lcp
        self._size = len(padded_text) - max_lcp
        self._prefixes = sliding_window_view(padded_text, max_lcp)

    def sort(self, level: _Level) -> Iterator[Block]:
        lms_blocks: Iterable[Block] = ()
        if level.valley_count:
            reduced_blocks = self.sort(_build_reduced_level(level, self._folder))
            lms_blocks = (
                (level.valleys[indices].astype(np.int64), lcp)
                for indices, lcp in reduced_blocks
            )
        return self._induce(level, self._induce(level, lms_blocks, _UP), _DOWN)

    def _induce(
        self, level: _Level, seeds: Iterable[Block], direction: int
    ) -> Iterator[Block]:
        """Run one induction pass from reverse-ordered ``seeds``, which the ascending pass omits."""
        lcp_history = self._folder.zeros(level.size + 1, np.min_scalar_type(self._cap))
        previous, rank = level.empty_suffix, 1
        for block in _coalesce_blocks(self._popped(level, seeds, direction)):
            lcp = self._common(
                level, np.concatenate([previous, block]), lcp_history[: rank + 1]
            )
            lcp_history[rank : rank + len(block)] = lcp
            previous = block[-1:]
            rank = rank + len(block)
            positions = block[:, 1] >> _COMMON_BITS
            selection = (
                slice(None)
                if direction == _DOWN
                else block[:, 0] & 1 << _RANK_BITS == 0
            )
            yield positions[selection], lcp[selection]

    def _popped(
        self, level: _Level, seeds: Iterable[Block], direction: int
    ) -> Iterator:
        """Yield the seed tuples and all tuples induced from them, in pass order."""
        queue = DiskPriorityQueue(self._folder)
        rank = level.size
        for positions, lcp in seeds:
            slots = 2 * level.bucket_edge(positions, direction, far=True) - 1
            queue.push(
                _build_tuples(slots, rank - np.arange(len(positions)), positions, lcp)
            )
            rank -= len(positions)
        queue.push(level.induce_from(level.empty_suffix, 0, direction, self._cap)[1])
        rank, batch_size = 1, 64
        while len(block := queue.peek(batch_size)):
            num_final, induced = level.induce_from(block, rank, direction, self._cap)
            queue.pop(num_final)
            queue.push(induced)
            if num_final < len(block) or num_final == batch_size:
                batch_size = (batch_size + 3 * num_final) // 2 + 16
            rank += num_final
            yield block[:num_final].copy()

    def _common(
        self, level: _Level, tuples: np.ndarray, lcp_history: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of each adjacent pair of sorted tuples.

        Seeds in the same slot already store their LCP. For induced tuples in the same slot, it is
        the stored run length plus the LCP of their inducers, which is a range minimum over this
        pass's ``lcp_history``. All other pairs are compared directly in the text.
        """
        slots = tuples[:, 0] >> _RANK_BITS
        ranks = tuples[:, 0] & 2**_RANK_BITS - 1
        lcp = tuples[:-1, 1] & MAX_COMMON
        is_induced = slots[1:] & 1 == 0
        is_derivable = (slots[1:] == slots[:-1]) & (
            ranks[1:] - ranks[:-1] <= _LONGEST_RANGE
        )
        is_derivable &= ~is_induced | (ranks[1:] + 1 < len(lcp_history))
        if len(indices := np.flatnonzero(is_derivable & is_induced)):
            lcp[indices] += _range_minima(
                lcp_history, ranks[indices] + 1, ranks[indices + 1] + 1
            )
        if len(indices := np.flatnonzero(~is_derivable)):
            left, right = (
                level.byte_at(tuples[indices + step, 1] >> _COMMON_BITS)
                for step in (0, 1)
            )
            mismatches = self._prefixes[left] != self._prefixes[right]
            first_mismatch = mismatches.argmax(axis=1)
            first_mismatch[(first_mismatch == 0) & ~mismatches[:, 0]] = self._cap
            lcp[indices] = np.minimum(
                first_mismatch, self._size - np.maximum(left, right)
            )
        return np.minimum(lcp, self._cap)


def _coalesce_blocks(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small blocks of tuples to amortize NumPy call overhead."""
    pending, size = [], 0
    for block in blocks:
        pending.append(block)
        if (size := size + len(block)) >= _SCAN // 8:
            yield np.concatenate(pending)
            pending, size = [], 0
    if pending:
        yield np.concatenate(pending)


def sort_suffixes(
    chunks: Iterable[np.ndarray], folder: SpillFolder, max_lcp: int
) -> Iterator[Block]:
    """Return the suffix array of the concatenated byte ``chunks``, in descending order.

    The chunks are consumed eagerly. LCP values are capped at ``max_lcp`` bytes.
    """
    name, file = folder.create()
    counts = np.zeros(256, np.int64)
    with file:
        for chunk in chunks:
            file.write(chunk)
            counts += np.bincount(chunk, minlength=256)
        file.write(bytes(max_lcp))
    if counts.sum() > MAX_TEXT_BYTES or not 0 < max_lcp <= MAX_COMMON:
        raise ValueError(
            f"need at most {MAX_TEXT_BYTES} bytes and a cap from 1 to {MAX_COMMON}"
        )
    text = folder.mapped(name, np.uint8)
    top_level = _Level(folder, text[:-max_lcp], sizes_to_offsets(counts), None)
    return _InducedSorter(folder, text, max_lcp).sort(top_level)
