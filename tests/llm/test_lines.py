import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import edit_distance, remove_duplicate_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    sort_in_corpus_order,
    create_numbered_documents,
    create_edge_case_documents,
)
from tonewire.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    banded_distance,
    pair_sketches,
)
from tonewire.llm.lines import remove_repeated_lines

COLUMNS = "doc_id text n_lines removed_lines"
SHORT_TEXTS = st.text("ab😀", max_size=12)


def test_edge_cases_match_brute_force(spark):
    expected = remove_duplicate_lines(sort_in_corpus_order(EDGE_CASE_ROWS))
    assert_rows(
        remove_repeated_lines(create_edge_case_documents(spark)), COLUMNS, expected
    )


def test_empty_input(spark):
    assert remove_repeated_lines(create_numbered_documents(spark)).collect() == []


@pytest.mark.parametrize(("max_edits", "tile_lines"), [(1, 2_048), (2, 5), (3, 2_048)])
def test_deduplicates_randomly_edited_lines(spark, max_edits, tile_lines):
    rng = random.Random(max_edits)
    alphabet = "abcdefghé😀 "

    def apply_random_edits(line):
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(line))
            inserted = rng.choice(["", rng.choice(alphabet)])
            n_deleted = rng.randint(0, 1)
            line = line[:pos] + inserted + line[pos + n_deleted :]
        return line

    base_lines = [
        "".join(rng.choices(alphabet, k=rng.randint(7, 22))) for _ in range(150)
    ] + ["a" * 12]
    lines = [
        *map(apply_random_edits, base_lines * 3),
        *[f"order no {rng.random():.5f}" for _ in range(80)],
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)]
    result = remove_repeated_lines(
        create_numbered_documents(spark, *texts), max_edits, 9, tile_lines
    )
    assert_rows(
        result, COLUMNS, remove_duplicate_lines(list(enumerate(texts)), max_edits, 9)
    )


def test_rejects_min_length_too_short_for_max_edits(spark):
    with pytest.raises(ValueError, match="min_length"):
        remove_repeated_lines(
            create_numbered_documents(spark), max_edits=3, min_length=6
        )


@settings(max_examples=1_000, database=None, deadline=None)
@given(SHORT_TEXTS, SHORT_TEXTS, st.integers(0, 5))
def test_banded_distance_and_sketch_bound_agree_with_edit_distance(left, right, limit):
    distance = edit_distance(left, right)
    assert banded_distance(left, right, limit) == (
        distance if distance <= limit else None
    )
    left_sketch, right_sketch = pair_sketches([left, right])
    assert (left_sketch ^ right_sketch).bit_count() <= SKETCH_BITS_PER_EDIT * distance
