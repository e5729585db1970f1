"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Each operator reads only the columns listed
in its docstring, so extra input columns never collide with its internal column names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
