"""Toxicity scores learned from confirmed toxic examples and unlabelled text alone.

Moderation usually confirms toxic texts and says nothing about the rest. Given the share of toxic
texts in the corpus, the risk on harmless texts can still be estimated: it is the risk on unlabelled
texts less that share of the risk on toxic ones. Training keeps this estimate from turning negative
(Kiryo, Niu, du Plessis and Sugiyama 2017), which is how such learners otherwise overfit.

The features are *cues*: words, and beginnings of words, that stand out among the toxic examples.
All unlabelled texts take part: each block of them trains one classifier, and these are averaged.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.llm import arrays
from tonewire.llm.frames import materialize, with_computed_columns
from tonewire.sources import storage

_STEM_LENGTHS = range(3, 9)
_TRIM_CHARS = string.punctuation + "¡¿«»‘’“”„…"

# Rates are per this many words. Texts count as a little longer, so that tiny ones are not extreme.
_RATE_PER, _PADDING_WORDS = 300, 50


def _extract_word_forms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """The row and the code of every word, and for each code the cues that its word can give."""
    words, rows = arrays.split_words(texts)
    codes, distinct = arrays.factorize(words.cast(pa.string()))
    whole = pc.binary_join_element_wise(
        pc.utf8_trim(pc.utf8_lower(distinct), _TRIM_CHARS), " ", ""
    )
    forms = [
        whole,
        *[pc.utf8_slice_codeunits(whole, 0, length) for length in _STEM_LENGTHS],
    ]
    sizes = 1 + np.searchsorted(_STEM_LENGTHS, pc.utf8_length(whole).to_numpy())
    word, form = arrays.expand_indices(sizes)
    values = pa.concat_arrays(forms).take(form * len(whole) + word)
    return (
        rows,
        codes,
        pa.LargeListArray.from_arrays(arrays.sizes_to_offsets(sizes), values),
    )


class SparseFeatures(NamedTuple):
    """A sparse matrix: for each text and each cue in it, the root of the cue's rate there."""

    rows: np.ndarray
    cues: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, texts: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.cues], texts)


def _extract_features(
    texts: pa.Array, cues: pa.Array | None
) -> tuple[SparseFeatures, pa.Array]:
    """Without ``cues``, every form counts as one. Returns the cues along with their features."""
    rows, codes, forms = _extract_word_forms(texts)
    cues = pc.unique(forms.values) if cues is None else cues
    found = pc.index_in(forms.values, cues)
    owners = pc.list_parent_indices(forms).filter(found.is_valid()).to_numpy()
    sizes = np.bincount(owners, minlength=len(forms))
    word, step = arrays.expand_indices(sizes[codes])
    cue = found.drop_null().to_numpy()[
        arrays.sizes_to_offsets(sizes)[codes[word]] + step
    ]
    pairs, counts = np.unique(rows[word] << 32 | cue, return_counts=True)
    lengths = np.bincount(rows)[pairs >> 32] + _PADDING_WORDS
    return (
        SparseFeatures(
            pairs >> 32, pairs & 0xFFFFFFFF, np.sqrt(_RATE_PER * counts / lengths)
        ),
        cues,
    )


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        found, forms = _extract_features(chunk["text"], None)
        yield pa.record_batch({"cue": forms, "texts": np.bincount(found.cues)})


def _count_cues(
    cues: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(cues), np.int64)
    for chunk in arrays.iter_chunks(batches):
        counts += np.bincount(
            _extract_features(chunk["text"], cues)[0].cues, minlength=len(cues)
        )
    yield pa.record_batch({"cue": cues, "texts": counts}).filter(counts > 0)


def _count_texts_per_cue(texts: DataFrame, kernel: Callable, name: str) -> DataFrame:
    counted = texts.select("text").mapInArrow(kernel, "cue string, texts long")
    return counted.groupBy("cue").agg(F.sum("texts").alias(name))


def _build_feature_lists(cues: pa.Array, texts: pa.Array) -> list[pa.Array]:
    found, _ = _extract_features(texts, cues)
    offsets = arrays.sizes_to_offsets(
        np.bincount(found.rows, minlength=len(texts))
    ).astype(np.int32)
    return [
        pa.ListArray.from_arrays(offsets, column)
        for column in (found.cues, found.values)
    ]


def _count_distinct_features(texts: DataFrame, cues: pa.Array, *by: str) -> DataFrame:
    """Each distinct pair of ``cues`` and ``values``, with the ``count`` of texts that have it."""
    schema = "cues array<long>, values array<double>"
    listed = with_computed_columns(
        texts, "text", partial(_build_feature_lists, cues), schema
    )
    return listed.groupBy(*by, "cues", "values").count()


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model on the rates of ``cues``. A cue that ends in a space is a whole word."""

    cues: pa.Array
    weights: np.ndarray
    bias: float

    def _scores(self, texts: pa.Array) -> list[np.ndarray]:
        features, _ = _extract_features(texts, self.cues)
        return [_sigmoid(self.bias + features.times(self.weights, len(texts)))]

    def score(self, documents: DataFrame) -> DataFrame:
        """Adds ``score``, from 0 to 1, which depends on the whole text and nothing else.

        Null and empty texts score like any text without cues. Nothing is shuffled.
        """
        return with_computed_columns(
            documents, F.make_valid_utf8("text"), self._scores, "score double"
        )


@dataclass(frozen=True)
class PositiveUnlabelledLearner:
    """Fits a ``ToxicityModel`` on at most ``max_toxic`` examples, drawn by a hash of their id.

    The examples' ``max_candidates`` commonest forms are counted in all texts. Of these, at most
    ``max_cues`` become cues, each with a log-likelihood ratio of ``min_evidence`` or more. One
    classifier learns from about ``block_rows`` unlabelled texts. ``penalty`` is the strength of
    weight decay, relative to the loss of one toxic example.
    """

    max_toxic: int = 5_000
    max_candidates: int = 200_000
    max_cues: int = 1_000
    min_evidence: float = 5.0
    block_rows: int = 50_000
    penalty: float = 0.03
    steps: int = 300
    learning_rate: float = 0.1

    def fit(
        self, documents: DataFrame, toxic_ids: DataFrame, class_prior: float
    ) -> ToxicityModel:
        """Learns from the documents named in ``toxic_ids``, and from all of them as unlabelled.

        ``class_prior`` is the share of toxic texts among the documents. Null and unknown ids name
        no example, and of rows that share an id the greatest text is the example. Without examples
        or cues the model gives every text the prior.
        """
        if not 0 <= class_prior <= 1:
            raise ValueError(
                f"the class prior is a share from 0 to 1, got {class_prior}"
            )
        prior = float(np.clip(class_prior, 1e-6, 1 - 1e-6))
        texts = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
        with storage.scratch_scope():
            examples = materialize(self._examples(texts, toxic_ids), "examples")
            size = texts.count()
            cues = self._select_cues(
                examples, texts, examples.count() / max(1, size), prior
            )
            if not len(cues):
                return ToxicityModel(cues, np.zeros(0), math.log(prior / (1 - prior)))
            toxic = _count_distinct_features(examples, cues).toArrow()
            block = F.pmod(
                F.xxhash64("doc_id"), F.lit(math.ceil(size / self.block_rows))
            )
            unlabelled = _count_distinct_features(
                texts.withColumn("block", block), cues, "block"
            )
            settings = (len(cues), prior, self.penalty, self.steps, self.learning_rate)
            fitted = unlabelled.groupBy("block").applyInArrow(
                lambda rows: _train(toxic, rows.drop_columns("block"), *settings),
                "place long, weight double",
            )
            averaged = (
                fitted.groupBy("place").agg(F.avg("weight").alias("weight")).toArrow()
            )
        weights, (bias,) = np.split(
            averaged.sort_by("place")["weight"].to_numpy(), [-1]
        )
        return ToxicityModel(
            cues.filter(weights > 0), weights[weights > 0], float(bias)
        )

    def _examples(self, texts: DataFrame, toxic_ids: DataFrame) -> DataFrame:
        confirmed = (
            toxic_ids.select("doc_id").dropna().intersect(texts.select("doc_id"))
        )
        drawn = materialize(
            confirmed.orderBy(F.xxhash64("doc_id")).limit(self.max_toxic), "drawn"
        )
        by_id = texts.join(F.broadcast(drawn), "doc_id").groupBy("doc_id")
        return by_id.agg(F.max("text").alias("text"))

    def _select_cues(
        self,
        examples: DataFrame,
        texts: DataFrame,
        examples_per_text: float,
        prior: float,
    ) -> pa.Array:
        """Ranks forms by how unlikely their count among the examples is at their general rate."""
        seen = F.col("seen")

        def best(counts: DataFrame, expected: Column, most: int) -> DataFrame:
            evidence = F.when(
                seen > expected, seen * F.log(seen / expected) - seen + expected
            )
            telling = counts.filter(evidence >= self.min_evidence)
            return telling.orderBy(evidence.desc(), "cue").limit(most)

        def cues_of(rows: DataFrame) -> pa.Array:
            return rows.toArrow()["cue"].combine_chunks()

        # Even a form that only toxic texts hold turns up in their share of the unlabelled ones.
        least = seen * prior
        forms = _count_texts_per_cue(examples, _count_forms, "seen")
        candidates = materialize(best(forms, least, self.max_candidates), "candidates")
        overall = _count_texts_per_cue(
            texts, partial(_count_cues, cues_of(candidates)), "overall"
        )
        expected = F.greatest(F.col("overall") * examples_per_text, least)
        return cues_of(best(candidates.join(overall, "cue"), expected, self.max_cues))


def _train(toxic: pa.Table, unlabelled: pa.Table, *settings) -> pa.Table:
    both = pa.concat_tables([toxic, unlabelled], promote_options="permissive")
    rows, _ = arrays.expand_indices(arrays.get_lengths(both["cues"]))
    features = SparseFeatures(
        rows, *[pc.list_flatten(both[c]).to_numpy() for c in ("cues", "values")]
    )
    counts = both["count"].to_numpy()
    is_toxic = np.arange(len(both)) < len(toxic)
    model = minimise_risk(features, counts * is_toxic, counts * ~is_toxic, *settings)
    return pa.table({"place": np.arange(len(model)), "weight": model})


def minimise_risk(
    features: SparseFeatures,
    toxic: np.ndarray,
    unlabelled: np.ndarray,
    n_cues: int,
    prior: float,
    penalty: float,
    steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Non-negative weights and then a bias, by Adam on the non-negative risk with sigmoid loss.

    ``toxic`` and ``unlabelled`` tell how many texts of each kind every row of features stands for.
    """
    model = np.append(np.zeros(n_cues), np.log(prior / (1 - prior)))
    one_example = prior / toxic.sum()
    as_toxic = toxic * one_example
    as_harmless = unlabelled / unlabelled.sum() - as_toxic
    mean = np.zeros_like(model)
    square = np.zeros_like(model)
    for step in range(1, steps + 1):
        scores = _sigmoid(model[-1] + features.times(model, len(toxic)))
        # While the risk on harmless texts is estimated below zero, the step only undoes that.
        shares = as_harmless - as_toxic if as_harmless @ scores >= 0 else -as_harmless
        slopes = shares * scores * (1 - scores)
        pulls = np.bincount(
            features.cues, features.values * slopes[features.rows], n_cues
        )
        gradient = np.append(pulls + penalty * one_example * model[:-1], slopes.sum())
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        scale = np.sqrt(square / (1 - 0.99**step)) + one_example
        model -= learning_rate * mean / (1 - 0.9**step) / scale
        model[:-1] = np.maximum(model[:-1], 0)
    return model
