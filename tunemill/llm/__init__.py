"""Operators that prepare text and embeddings for training language models.

Nothing else in the library imports this package. Documents are rows with a ``doc_id`` and a ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
