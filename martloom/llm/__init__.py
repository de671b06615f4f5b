"""Operators that prepare a text corpus for training language models.

The text operators take a DataFrame of *documents* with the columns ``doc_id`` and ``text``, and follow these rules:

- Null text is treated as an empty string. Each text is processed in full, so a task's longest text must fit in memory.
- Rows are keyed by both id and text, so different texts with null or duplicate ids are never conflated.
- Other columns pass through, unless an output column of the same name overwrites them.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
