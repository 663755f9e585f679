"""Text preprocessing for LLM training: archives, extraction, filtering, deduplication and tokenization.

Each operator takes and returns DataFrames. ``jobs`` applies them to the tables in a data directory.
Nothing else in tastemap depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
