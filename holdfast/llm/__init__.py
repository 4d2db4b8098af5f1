"""Corpus preparation for LLM training: language identification, deduplication, scanning, scoring, search and mixing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Per-document operators map a text column to a
struct column: they need no shuffle, preserve duplicate rows, and cannot collide with the caller's other columns.
Operators that compare documents take and return DataFrames, and read only the columns that they explicitly
reference.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
