"""Operators that turn a corpus of documents into training data for language models.

Operators read the ``doc_id`` and ``text`` columns, and some also read ``lang`` or ``source``. Added
columns replace input columns of the same name, and all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle Arrow UDFs by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
