"""Corpus preprocessing for language model training. Not imported by the rest of the library.

Every document operator takes a DataFrame with an integer `doc_id` and a string `text` column.
Unless its docstring says otherwise:

- It returns all input rows, including duplicates, with its result columns appended.
- Other columns pass through, unless overwritten by a result column of the same name.
- Null text is treated as empty, text is never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
