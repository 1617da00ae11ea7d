"""Operators that turn a raw text corpus into training data for language models.

A corpus is a table with an integer ``doc_id`` and a ``text`` column. Any value may be null, rows
may be duplicated, and other columns may have any names. Words are delimited by ASCII whitespace
(space, and tab through carriage return). Texts are always processed in full, so task memory
scales with the longest document rather than the size of the corpus.
"""

from pyspark import cloudpickle

import tabforge

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tabforge)
