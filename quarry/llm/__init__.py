"""Operators that prepare language-model training data: duplicates, languages, quality,
vector search, mixing, packing, token files and web archives.

Functions that run inside tasks travel to the executors by value, so the package need be
installed only where the session starts.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
