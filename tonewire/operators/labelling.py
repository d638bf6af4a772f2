"""Attach ground-truth labels to messages by matching on their text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.columns import LABEL, TEXT
from tonewire.operators.joins import lookup
from tonewire.operators.prepare import filter_valid_labels
from tonewire.sources.storage import materialize


def _text_digest() -> Column:
    return F.unhex(F.sha2(TEXT, 256)).alias("_digest")


def attach_labels(messages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add to each message the majority ``label``, 0 or 1, of ``labelled`` rows with identical text.

    The label is null on a tie and for unmatched, null or empty text. No message is dropped or
    duplicated, however often its text was labelled.
    """
    valid_labelled = filter_valid_labels(labelled).filter(F.col(TEXT) != "")
    vote_margin = F.sum(2 * F.col(LABEL) - 1)
    majority_label = F.when(vote_margin != 0, (vote_margin > 0).cast("double")).alias(
        LABEL
    )
    label_lookup = materialize(
        valid_labelled.groupBy(_text_digest()).agg(majority_label).dropna(), "labels"
    )
    salt_cols = [name for name in messages.columns if name not in (TEXT, LABEL)] or [
        TEXT
    ]
    hashed_messages = messages.drop(LABEL).select("*", _text_digest())
    return lookup(hashed_messages, label_lookup, "_digest", F.struct(*salt_cols)).drop(
        "_digest"
    )
