"""Validate the predefined jobs on sample tables against reference implementations and labels."""

import hashlib
import struct
import zlib

import numpy as np
import pytest
from pytest import approx

from tests.helpers import rows, read_table_rows
from tests.llm import brute_force
from tests.llm.corpus import assert_rows
from tonewire.llm import queries


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def texts(medium_dir):
    docs = read_table_rows(medium_dir, "documents")
    return dict(sorted((row["doc_id"], row["text"]) for row in docs))


def test_token_round_trip(spark, medium_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        ids = brute_force.tokenizer().encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((doc_id, len(ids), sha256(packed), sha256(text.encode())))
    assert_rows(queries.token_round_trip(spark, medium_dir), "*", expected)


def test_toxicity_recall_and_precision_on_held_out_documents(spark, large_dir):
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, large_dir).collect()
    }
    assert all(row.held_out == (fold(doc_id, 5) == 0) for doc_id, row in scored.items())
    labels = [
        row
        for row in read_table_rows(large_dir, "labels")
        if scored[row["doc_id"]].held_out
    ]
    y_true = np.array([row["toxic"] for row in labels])
    y_pred = np.array([scored[row["doc_id"]].predicted for row in labels])
    assert y_pred[y_true == 1].mean() > 0.85 and y_true[y_pred == 1].mean() > 0.9


def test_quality_verdicts(spark, medium_dir, texts):
    actual = {
        row.doc_id: row for row in queries.quality_verdicts(spark, medium_dir).collect()
    }
    expected_stats = {
        doc_id: brute_force.text_statistics(text) for doc_id, text in texts.items()
    }
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == expected_stats
    labels = [
        (row["quality"], actual[row["doc_id"]])
        for row in read_table_rows(medium_dir, "labels")
    ]
    assert (
        np.mean([row.kept == label for label, row in labels if not row.base_failed])
        > 0.99
    )


def test_archived_pages(spark, medium_dir):
    pages = [
        (row["page_id"], row["html"].encode())
        for row in read_table_rows(medium_dir, "pages")
    ]
    expected = [
        (page_id, len(raw), hashlib.sha1(raw).hexdigest(), "response", None)
        for page_id, raw in pages
    ]
    columns = "page_id payload_bytes payload_digest record_type refers_to"
    assert_rows(queries.archived_pages(spark, medium_dir), columns, expected)


def test_near_duplicate_groups(spark, medium_dir, texts):
    ids = list(texts)
    fingerprints = list(map(brute_force.fingerprint, texts.values()))
    roots = brute_force.find_components(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", ids[root])
        for doc_id, value, root in zip(ids, fingerprints, roots)
    ]
    groups = queries.near_duplicate_groups(spark, medium_dir)
    assert_rows(groups, "doc_id fingerprint component_id", expected)


def test_repeated_substrings(spark, medium_dir, texts):
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(deduped),
            len(spans),
            sha256(deduped),
        )
        for doc_id, (spans, deduped) in zip(
            texts, brute_force.remove_duplicate_substrings(texts.values())
        )
    ]
    assert_rows(queries.repeated_substrings(spark, medium_dir), "*", expected)


def test_benchmark_overlap(spark, medium_dir, texts):
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(medium_dir, "benchmark")
    ]
    reference = brute_force.compute_contamination(texts.values(), items)
    expected = [
        (doc_id, n_words, n_hit, len(ids), sha256(",".join(ids).encode()), contaminated)
        for doc_id, (n_words, n_hit, ids, contaminated) in zip(texts, reference)
    ]
    assert_rows(
        queries.benchmark_overlap(spark, medium_dir).drop("spans"), "*", expected
    )


def test_repeated_lines(spark, small_dir):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    )
    expected = [
        (*fields, len(removed))
        for *fields, removed in brute_force.remove_duplicate_lines(docs)
    ]
    assert_rows(
        queries.repeated_lines(spark, small_dir),
        "doc_id text n_lines n_removed",
        expected,
    )


def test_stated_licences(spark, medium_dir, texts):
    actual = dict(
        rows(queries.stated_licences(spark, medium_dir).select("doc_id", "licences"))
    )
    notice = "Released under the MIT License."
    mit_doc_ids = {
        doc_id for doc_id, text in texts.items() if notice in text.split("\n")
    }
    assert actual.keys() == texts.keys()
    assert (
        mit_doc_ids
        and {doc_id for doc_id in actual if "MIT" in actual[doc_id]} == mit_doc_ids
    )


def test_language_model_scores(spark, medium_dir, texts):
    reference = brute_force.Models(
        [texts[doc_id] for doc_id in texts if fold(doc_id, 7) != 2], 4
    )
    scored = queries.language_model_scores(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in scored) == list(texts)
    assert {row.train_tokens for row in scored} == {reference.counts.total()}
    for row in scored:
        assert row.held_out == (fold(row.doc_id, 7) == 2)
        actual = (row.n_tokens, row.n_known, row.base_score, row.score)
        assert actual == approx(reference.scores(texts[row.doc_id]))
