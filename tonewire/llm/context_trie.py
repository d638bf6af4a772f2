"""Byte-context trie for prediction by partial matching (PPM), stored as one row per node.

A *gram* is a symbol plus its preceding bytes, and a *context* is the preceding bytes alone. Each is
packed into one integer below a marker bit, with the oldest byte least significant. Dropping the
oldest byte to reach a node's parent is then a right shift. The byte 0xFF, which never occurs in
UTF-8, serves as both start padding and the end-of-text symbol.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewire.llm import arrays
from tonewire.operators.joins import lookup

MAX_ORDER = 6
SYMBOLS = 256
_BOUNDARY = b"\xff"


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram for every byte and end-of-text symbol, and the n-gram count per text."""
    prefix, suffix, separator = (
        pa.scalar(_BOUNDARY * n, pa.large_binary()) for n in (order, 1, 0)
    )
    padded = pc.binary_join_element_wise(
        prefix, arrays.as_bytes(texts), suffix, separator
    )
    data, offsets = arrays.flatten_bytes(padded)
    marker_bit = SYMBOLS ** (order + 1)
    ngrams = arrays.sliding_uint64(data) & marker_bit - 1
    ngrams |= marker_bit
    cross_text_indices = offsets[1:, None] - 1 - np.arange(order)
    return (
        np.delete(ngrams, cross_text_indices.ravel()).view(np.int64),
        np.diff(offsets) - order,
    )


def _contexts(order: int) -> Column:
    """Explode the ``gram`` column into one (``context``, ``symbol``) row per context length."""
    symbol = (
        F.shiftright("gram", 8 * order)
        .bitwiseAND(SYMBOLS - 1)
        .cast("int")
        .alias("symbol")
    )
    full_context = (
        F.col("gram").bitwiseAND(SYMBOLS**order - 1).bitwiseOR(SYMBOLS**order)
    )
    contexts = [
        F.shiftright(full_context, 8 * i).alias("context") for i in range(order + 1)
    ]
    return F.inline(F.array(*[F.struct(context, symbol) for context in contexts]))


def build_trie(ngrams_df: DataFrame, order: int) -> DataFrame:
    """Build the trie nodes of all orders from the ``gram`` and ``count`` columns.

    Each node holds its per-symbol ``counts`` and their ``total``. ``shadow`` is the total count of
    the same symbols in the parent, which is excluded there after an escape from this node. Once
    the counts are aggregated, no group exceeds 256 rows.
    """
    grouped_edges = ngrams_df.select(_contexts(order), "count").groupBy(
        "context", "symbol"
    )
    sibling_window = Window.partitionBy(F.shiftright("context", 8), "symbol")
    return (
        grouped_edges.agg(F.sum("count").alias("count"))
        .withColumn("in_parent", F.sum("count").over(sibling_window))
        .groupBy("context")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("symbol", "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("total"),
            F.sum("in_parent").alias("shadow"),
        )
    )


def log_probabilities(
    ngrams_df: DataFrame, trie_df: DataFrame, order: int
) -> DataFrame:
    """Compute the base-10 ``log_probability`` of each distinct ``gram``'s symbol.

    Prediction starts at the longest known context and escapes towards the root until the symbol has
    a nonzero count. The escape count is the number of distinct symbols in the context (method C,
    Moffat 1990), and those symbols are excluded from all shorter contexts. An escape from the root
    falls back to a uniform distribution over the remaining symbols.
    """
    context_stats = F.struct(
        "context",
        F.coalesce(F.try_element_at("counts", "symbol"), F.lit(0)).alias("count"),
        F.size("counts").alias("symbols"),
        "total",
        "shadow",
    )
    steps_df = (
        lookup(ngrams_df.select("gram", _contexts(order)), trie_df, "context", "gram")
        .select("gram", F.when(F.col("total").isNotNull(), context_stats).alias("step"))
        .groupBy("gram")
        .agg(F.sort_array(F.collect_list("step"), asc=False).alias("steps"))
    )

    def get_step_field(index: int, name: str) -> Column:
        return F.coalesce(F.get("steps", index)[name], F.lit(0))

    # Build the expression from the root outwards: each context either predicts the symbol or
    # escapes to the expression already built for the shorter contexts.
    probability = 1 / (SYMBOLS - F.coalesce(F.array_max("steps.symbols"), F.lit(0)))
    for index in reversed(range(order + 1)):
        num_symbols = get_step_field(index, "symbols") - get_step_field(
            index - 1, "symbols"
        )
        denominator = (
            get_step_field(index, "total")
            - get_step_field(index - 1, "shadow")
            + num_symbols
        )
        escape_prob = F.when(num_symbols > 0, num_symbols / denominator).otherwise(1.0)
        count = get_step_field(index, "count")
        probability = F.when(count > 0, count / denominator).otherwise(
            escape_prob * probability
        )
    return steps_df.select("gram", F.log10(probability).alias("log_probability"))
