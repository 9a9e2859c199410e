"""Text preprocessing for LLM training: filtering, deduplication, archiving and packing.

Every operator takes a DataFrame with an integer id column and a text column, whose names are
configurable, and ignores other columns. Null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
