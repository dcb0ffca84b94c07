"""Operators that turn raw text into training data for language models.

All operators handle edge cases the same way. Null text is treated as empty, invalid UTF-8 is
replaced with U+FFFD, and empty input produces empty output. Operators that add columns preserve
all rows, including duplicates, and all other columns; an input column with the same name as an
added one is overwritten. Text offsets are zero-based code point indices with exclusive ends.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
