"""Operators that turn a web crawl into training data for a language model.

Nothing else in the library imports this package. See README.md in this folder for details.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors can run this package's NumPy kernels without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
