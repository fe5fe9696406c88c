"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text``. ``dipwatch.llm.queries`` applies them to
stored tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
