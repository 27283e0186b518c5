"""Prepare a text corpus for language-model training: filter, deduplicate, score, mix, archive and pack it.

The operators take DataFrames with an integer `doc_id` column and a `text` column, and ignore other columns.
Null text is treated as an empty string. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
