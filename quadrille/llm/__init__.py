"""Operators that turn raw documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing else in the library depends on this package.

Every operator processes text without truncation and returns an empty DataFrame with its usual schema for empty input.
Extra columns are safe, whatever their names. Each docstring describes how nulls, ties and duplicates are handled.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
