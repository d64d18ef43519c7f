"""Operators that prepare a text corpus for training language models.

They take a table of documents with an integer ``doc_id`` and a string ``text``. Other columns are
ignored, regardless of name, unless an operator documents that it passes them through.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
