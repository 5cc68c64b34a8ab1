"""Operators that turn a raw text corpus into training data for language models.

All operators take documents with ``doc_id`` and ``text`` columns. Nothing else in riskloom depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need riskloom installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
