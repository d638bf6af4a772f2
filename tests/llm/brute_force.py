"""Brute-force reference implementations of the corpus operators."""

import base64
import math
import os
import re
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import tiktoken
import xxhash

from tonewire.llm.bpe import SPLIT_PATTERN
from tonewire.llm.queries import VOCABULARY_FILE


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def tokenizer() -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def text_statistics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def fingerprint(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_components(fingerprints: list[int], radius: int = 3) -> list[int]:
    """Label each fingerprint with the smallest index in its connected component.

    Two fingerprints share an edge if their Hamming distance is at most ``radius``.
    """
    labels = {}
    for root in range(len(fingerprints)):
        queue = [] if root in labels else [root]
        labels.setdefault(root, root)
        for node in queue:
            for other, value in enumerate(fingerprints):
                if (
                    other not in labels
                    and ((fingerprints[node] ^ value) % 2**64).bit_count() <= radius
                ):
                    labels[other] = root
                    queue.append(other)
    return [labels[i] for i in range(len(fingerprints))]


def remove_duplicate_substrings(
    texts: list[str | None], window_size: int = 100
) -> list[tuple]:
    """Return the removed spans and remaining bytes for each text."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if data[i : i + window_size] in seen:
                mask[i : i + window_size] = b"\1" * window_size
            seen.add(data[i : i + window_size])
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(data, mask) if not removed))
        )
    return results


def compute_contamination(texts: list[str | None], items: list[tuple]) -> list[tuple]:
    """Return each text's word count, matched word count, matched item ids and contamination flag."""

    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index, results = defaultdict(set), []
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(tokens) - 12, bool(tokens))):
            ngram_index[tokens[i : i + 13]].add(item_id)
    sizes = set(map(len, ngram_index))
    for tokens in map(tokenize, texts):
        spans = [(i, i + size) for size in sizes for i in range(len(tokens) - size + 1)]
        matches = [
            (start, stop) for start, stop in spans if tokens[start:stop] in ngram_index
        ]
        n_hit = len({i for match in matches for i in range(*match)})
        ids = {
            item for start, stop in matches for item in ngram_index[tokens[start:stop]]
        } - {None}
        results.append(
            (
                len(tokens),
                n_hit,
                sorted(map(str, ids)),
                n_hit > 0 and 20 * n_hit >= len(tokens),
            )
        )
    return results


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def remove_duplicate_lines(
    rows: list[tuple], max_edits: int = 2, min_length: int = 20
) -> list:
    """Return each row's id, deduplicated text, original line count and removed lines."""
    first_seen = {}
    by_length = defaultdict(list)
    results = []

    def find_near_duplicate(line: str) -> tuple | None:
        char_counts = Counter(line)
        lengths = range(
            max(min_length, len(line) - max_edits), len(line) + max_edits + 1
        )
        for _, candidate, counts in sorted(
            entry for size in lengths for entry in by_length[size]
        ):
            if len(line) >= min_length and (char_counts - counts).total() <= max_edits:
                if (distance := edit_distance(line, candidate)) <= max_edits:
                    return distance, *first_seen[candidate]
        return None

    for doc_id, text in rows:
        lines = text.split("\n") if text else []
        retained = []
        removed = []
        for line_number, line in enumerate(lines):
            match = words(line) and (
                (0, *first_seen[line])
                if line in first_seen
                else find_near_duplicate(line)
            )
            removed += [(line_number, *match)] if match else []
            retained += [] if match else [line]
            if words(line) and line not in first_seen:
                first_seen[line] = doc_id, line_number
                by_length[len(line)].append((len(first_seen), line, Counter(line)))
        results.append((doc_id, text and "\n".join(retained), len(lines), removed))
    return results


class Models:
    """PPM with escape method C and exclusion, and the add-one unigram baseline."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.trie = defaultdict(Counter)
        self.counts = Counter(
            token for text in texts for token in [*words(lower(text)), None]
        )
        for gram, count in Counter(
            gram for text in texts for gram in self._grams(text)
        ).items():
            for start in range(order + 1):
                self.trie[gram[start:-1]][gram[-1]] += count
        self.probability = cache(self._probability)

    def _grams(self, text: str | None) -> list[bytes]:
        data = b"\xff" * self.order + lower(text).encode() + b"\xff"
        return [data[i : i + self.order + 1] for i in range(len(data) - self.order)]

    def _probability(self, gram: bytes) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                s: n for s, n in self.trie[gram[start:-1]].items() if s not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if gram[-1] in counts:
                return escape_prob * counts[gram[-1]] / denominator
            escape_prob *= len(counts) / denominator if counts else 1
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    def scores(self, text: str | None) -> tuple:
        """Return the token count, in-vocabulary token count, baseline score and PPM score."""
        counts = [self.counts[token] for token in [*words(lower(text)), None]]
        denominator = self.counts.total() + len(self.counts) + 1
        base_score = sum(math.log10((count + 1) / denominator) for count in counts)
        ppm_score = sum(
            math.log10(self.probability(gram)) for gram in self._grams(text)
        )
        return len(counts), sum(map(bool, counts)), base_score, ppm_score
