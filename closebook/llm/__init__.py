"""Operators that turn raw documents into training data for language models.

Documents are DataFrames with `doc_id` and `text` columns. Unless documented otherwise:

- operators return one row per input row, including duplicates and rows with null IDs;
- null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD;
- other columns are ignored regardless of name, and filters pass them through unchanged;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
