"""Column functions for text, n-grams, term lookup, dates, states, ratings and sampling."""

import sys

from pyspark import cloudpickle

# Pickle Arrow functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
