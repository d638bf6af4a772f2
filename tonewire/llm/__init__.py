"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, it
preserves all input rows and columns and adds its output columns, overwriting any with the same
name. Null text is treated as empty, and empty input produces empty output. Operators that
compare documents evaluate their input more than once, so the input must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Serialise this package by value with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
