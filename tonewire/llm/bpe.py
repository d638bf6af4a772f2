"""Byte-level BPE: each task encodes with a recursive DuckDB query and decodes by aggregation.

Token ids match tiktoken's for the same ranks and split pattern, without special tokens. Splits can
differ only for recently added characters on which the two libraries' Unicode tables disagree.
"""

import base64
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tonewire.llm import arrays
from tonewire.llm.frames import with_computed_columns

# Pre-tokenisation pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_TOKENS = 1_000_000

# Each merge requires a full pass over the word, so long words are encoded in overlapping windows.
WINDOW_STEP, WINDOW_OVERLAP = 96, 32

_QUERY_BYTES = 256 * 1024
_CHUNK_BYTES = 4 * 1024**2
_DECODE_BATCH_SIZE = 500_000
_CACHE_BYTES = 16 * 1024**2

# Find every split of a token into two other tokens. Bytes are hex-encoded so they can be sliced.
MERGE_TABLE_SQL = """
SELECT head.id AS token, tail.id AS follower, whole.id AS merged
FROM (SELECT id, digits, unnest(range(2, length(digits), 2)) AS cut FROM tokens) AS whole
JOIN tokens AS head ON head.digits = whole.digits[:cut]
JOIN tokens AS tail ON tail.digits = whole.digits[cut + 1:]
"""

# Each row is a token covering bytes [start, stop) of its word. Each iteration merges the word's
# lowest-rank pair by dropping the left row and extending the right one. A word with no mergeable
# pair is marked ``settled``.
CONTRACTION_SQL = """
WITH RECURSIVE state(word, start, stop, token, follower, settled) AS (
    SELECT word, start, start + 1, token, follower, false FROM single_bytes
    UNION ALL (
        WITH best AS (
            SELECT word, (choice >> 32)::INT AS merged, (choice & 2147483647)::INT AS head, tail
            FROM (
                SELECT word, min(merged::BIGINT << 32 | start) AS choice,
                    arg_min(stop, merged::BIGINT << 32 | start) AS tail
                FROM state JOIN merges USING (token, follower)
                WHERE NOT settled GROUP BY word))
        SELECT word, if(start = tail, head, start), stop, if(start = tail, merged, token),
            if(stop = head, merged, follower), merged IS NULL
        FROM state LEFT JOIN best USING (word)
        WHERE NOT settled AND start IS DISTINCT FROM head))
SELECT word, token FROM state WHERE settled ORDER BY word, start
"""

DECODING_SQL = """
SELECT text, unhex(string_agg(coalesce(digits, 'EFBFBD'), '' ORDER BY place)) AS decoded
FROM placed_ids LEFT JOIN tokens USING (id)
GROUP BY text
"""


def _connect() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "temp_directory": ""})


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: ``tokens`` (id, hex-encoded bytes), ``merges`` and the id of each byte."""

    tokens: pa.Table
    merges: pa.Table
    byte_ids: np.ndarray
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        if len(ranks) > MAX_TOKENS:
            raise ValueError(
                f"a vocabulary is broadcast and may hold at most {MAX_TOKENS} tokens"
            )
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary lacks the single bytes {missing}")
        ids = pa.array(ranks.values(), pa.int32())
        tokens = pa.table({"id": ids, "digits": [token.hex() for token in ranks]})
        with _connect() as connection:
            merges = pa.table(
                connection.register("tokens", tokens).sql(MERGE_TABLE_SQL)
            )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, merges, byte_ids, pattern)

    @classmethod
    def load(
        cls, name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a ``.tiktoken`` file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as vocab_file:
            entries = [
                line.rstrip().rpartition(b" ") for line in vocab_file if line.strip()
            ]
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
        return cls.from_ranks(ranks, pattern)


def _to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive ``offsets``."""
    return _to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into phrases where a space follows a visible character.

    No ``SPLIT_PATTERN`` match or lookahead crosses these boundaries, so the pattern only needs to
    run once per distinct phrase. Returns the phrases and each text's offset into them.
    """
    data, offsets = arrays.flatten_bytes(texts)
    space_indices = np.flatnonzero(data[2:] == 0x20) + 2
    prev_byte = data[space_indices - 1]
    prev2_byte = data[space_indices - 2]
    follows_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (prev2_byte > 0xC2) & (
        prev2_byte < 0xE0
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[follows_visible]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.unflatten_bytes(data, boundaries), np.searchsorted(
        boundaries, offsets
    )


class _Codec:
    """Per-task BPE codec with its own DuckDB connection and a cache of token ids by phrase."""

    def __init__(self, broadcast_vocabulary: Broadcast):
        self._shared = broadcast_vocabulary
        self._forget()

    def _forget(self) -> None:
        self._phrases = pa.array([], pa.large_binary())
        self._phrase_ids = pa.array([], pa.list_(pa.int32()))

    @cached_property
    def _vocabulary(self) -> Vocabulary:
        return Vocabulary(**self._shared.value)

    @cached_property
    def _widths(self) -> dict[int, int]:
        ids, hex_tokens = self._vocabulary.tokens.to_pydict().values()
        return {
            token_id: len(hex_token) // 2
            for token_id, hex_token in zip(ids, hex_tokens)
        }

    @cached_property
    def _connection(self) -> duckdb.DuckDBPyConnection:
        connection = _connect()
        connection.from_arrow(self._vocabulary.tokens).to_table("tokens")
        connection.from_arrow(self._vocabulary.merges).to_table("merges")
        return connection

    def _query(self, query: str, name: str, **columns) -> pa.Table:
        return pa.table(self._connection.register(name, pa.table(columns)).sql(query))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._vocabulary.pattern == SPLIT_PATTERN:
            phrases, offsets = _split_before_spaces(texts)
        else:
            phrases = arrays.as_bytes(texts)
            offsets = np.arange(len(texts) + 1)
        if self._phrases.nbytes > _CACHE_BYTES:
            self._forget()
        num_cached = len(self._phrases)
        codes, self._phrases = arrays.factorize(
            pa.concat_arrays([self._phrases, phrases])
        )
        new_ids = self._encode_phrases(self._phrases[num_cached:])
        self._phrase_ids = pa.concat_arrays([self._phrase_ids, new_ids])
        return _concat_lists(self._phrase_ids.take(codes[num_cached:]), offsets)

    def _encode_phrases(self, phrases: pa.Array) -> pa.ListArray:
        pattern = regex.compile(self._vocabulary.pattern)
        texts = (phrase.decode(errors="replace") for phrase in phrases.to_pylist())
        if pattern.groups:
            matches = [[match[0] for match in pattern.finditer(text)] for text in texts]
        else:
            matches = list(map(pattern.findall, texts))
        words = pa.array(matches, pa.list_(pa.string()))
        codes, distinct_words = arrays.factorize(arrays.as_bytes(words.values))
        return _concat_lists(
            self._encode_words(distinct_words).take(codes), words.offsets.to_numpy()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. An in-vocabulary word is one token, even if no merges would produce it."""
        query = "SELECT word, id FROM words JOIN tokens ON lower(hex(bytes)) = digits"
        in_vocab = self._query(query, "words", word=np.arange(len(words)), bytes=words)
        sizes = arrays.get_lengths(words)
        oov_indices = np.delete(np.arange(len(words)), in_vocab["word"].to_numpy())
        is_long = sizes[oov_indices] > WINDOW_STEP + WINDOW_OVERLAP
        short_indices = oov_indices[~is_long]
        long_indices = oov_indices[is_long]
        parts = [
            _to_list_array(in_vocab["id"].to_numpy(), np.arange(len(in_vocab) + 1)),
            self._contract(words.take(short_indices)),
            self._contract_long(words.take(long_indices).to_pylist()),
        ]
        order = np.argsort(
            np.concatenate([in_vocab["word"].to_numpy(), short_indices, long_indices])
        )
        return pa.concat_arrays(parts).take(order)

    def _contract(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges, batching words by length since the longest sets the recursion depth."""
        sizes = arrays.get_lengths(words)
        order = np.argsort(sizes)
        parts = [self._phrase_ids[:0]]
        for batch in arrays.slices_by_size(sizes[order], _QUERY_BYTES):
            data, offsets = arrays.flatten_bytes(words.take(order[batch]))
            word_indices, starts = (
                index.astype(np.int32)
                for index in arrays.expand_indices(np.diff(offsets))
            )
            ids = self._vocabulary.byte_ids[data]
            next_ids = np.where(np.roll(starts, -1) > 0, np.roll(ids, -1), -1)
            columns = {
                "word": word_indices,
                "start": starts,
                "token": ids,
                "follower": next_ids,
            }
            result = self._query(CONTRACTION_SQL, "single_bytes", **columns)
            counts = np.bincount(result["word"].to_numpy(), minlength=len(offsets) - 1)
            parts.append(
                _to_list_array(
                    result["token"].to_numpy(), arrays.sizes_to_offsets(counts)
                )
            )
        return pa.concat_arrays(parts).take(np.argsort(order))

    def _contract_long(self, words: list[bytes]) -> pa.ListArray:
        windows = {
            word[max(0, offset - WINDOW_OVERLAP) : offset + WINDOW_STEP]
            for word in words
            for offset in range(0, len(word), WINDOW_STEP)
        }
        encoded = self._contract(pa.array(list(windows), pa.large_binary()))
        window_cache = dict(zip(windows, encoded.to_pylist()))
        return pa.array(
            [self._stitch(word, window_cache) for word in words], pa.list_(pa.int32())
        )

    def _stitch(self, word: bytes, window_cache: dict[bytes, list[int]]) -> list[int]:
        """Splice the encodings of overlapping windows at a token they share.

        A token sequence is the BPE encoding of its bytes if and only if the same holds for every
        adjacent pair. Each adjacent pair here comes from a single window, so the result is exact.
        """
        tokens_by_offset: dict[int, int] = {}
        for offset in range(0, len(word), WINDOW_STEP):
            for start in _window_starts(offset, tokens_by_offset):
                window = word[start : offset + WINDOW_STEP]
                if window not in window_cache:
                    window_cache[window] = self._contract(pa.array([window]))[0].as_py()
                window_tokens, stop = {}, start
                for token in window_cache[window]:
                    window_tokens[stop], stop = token, stop + self._widths[token]
                shared_offsets = (
                    pos
                    for pos in window_tokens
                    if tokens_by_offset.get(pos) == window_tokens[pos]
                )
                if (
                    splice_offset := 0 if start == 0 else next(shared_offsets, None)
                ) is not None:
                    break
            while (
                tokens_by_offset and next(reversed(tokens_by_offset)) >= splice_offset
            ):
                tokens_by_offset.popitem()
            tokens_by_offset.update(
                (pos, token)
                for pos, token in window_tokens.items()
                if pos >= splice_offset
            )
        return list(tokens_by_offset.values())

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        sizes, parts = arrays.get_lengths(token_ids), []
        for batch in arrays.slices_by_size(sizes, _DECODE_BATCH_SIZE):
            text_indices, positions = (
                index.astype(np.int32) for index in arrays.expand_indices(sizes[batch])
            )
            ids = pc.list_flatten(token_ids[batch])
            result = self._query(
                DECODING_SQL, "placed_ids", text=text_indices, place=positions, id=ids
            )
            row_indices = pc.index_in(
                np.arange(len(sizes[batch]), dtype=np.int32), result["text"]
            )
            parts.append(
                arrays.as_bytes(result["decoded"].combine_chunks().take(row_indices))
            )
        return pa.concat_arrays(parts)


def _window_starts(offset: int, tokens_by_offset: dict[int, int]) -> Iterator[int]:
    """Yield candidate window starts for ``offset``: the default, then exponentially further back."""
    yield max(0, offset - WINDOW_OVERLAP)
    for lookback, start in enumerate(reversed(tokens_by_offset), 1):
        if lookback > 2 and lookback.bit_count() == 1:
            yield start
    yield 0


def _create_codec(df: DataFrame, vocabulary: Vocabulary) -> _Codec:
    return _Codec(df.sparkSession.sparkContext.broadcast(vars(vocabulary)))


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise ``text`` and add ``token_ids`` and ``n_tokens``, without a shuffle.

    With ``packed``, ids are stored as one binary value of little-endian 32-bit integers instead of
    an array, the layout that training loaders memory-map. ``round_trip`` also adds the output of
    ``decode`` in the same pass. Null and empty texts have no tokens. Texts and words are never
    truncated, equal-rank pairs merge left to right, and duplicate rows are preserved.
    """
    codec = _create_codec(documents, vocabulary)

    def encode_batch(texts: pa.Array) -> list:
        ids = column = codec.encode(texts)
        if packed:
            data = ids.values.to_numpy().astype("<u4").view(np.uint8)
            column = arrays.unflatten_bytes(
                data, 4 * ids.offsets.to_numpy().astype(np.int64)
            )
        return [
            column,
            arrays.get_lengths(ids),
            *([codec.decode(ids)] if round_trip else []),
        ]

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    schema += ", decoded binary" if round_trip else ""
    return with_computed_columns(documents, "text", encode_batch, schema, _CHUNK_BYTES)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed or unpacked ``token_ids`` into a binary ``decoded`` column.

    A null list is treated as empty. Null and out-of-vocabulary ids decode to U+FFFD.
    """
    codec = _create_codec(df, vocabulary)
    packed = dict(df.dtypes)["token_ids"] == "binary"

    def decode_batch(ids: pa.Array) -> list:
        if packed:
            data, offsets = arrays.flatten_bytes(ids)
            ids = _to_list_array(data.view("<i4"), offsets // 4)
        return [codec.decode(ids)]

    return with_computed_columns(df, "token_ids", decode_batch, "decoded binary")
