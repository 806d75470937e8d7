"""LLM training data preparation: filtering, deduplication, scoring, mixing and tokenisation.

Nothing else in the library depends on this package. Its executor-side functions are pickled by value, so executors
need the third-party dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
