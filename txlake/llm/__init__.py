"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. A document is a row with ``doc_id`` and ``text`` columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
