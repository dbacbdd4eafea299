"""Operators that turn a text corpus into training data: classify, score, filter, deduplicate, mix, pack and archive.

Nothing else in the library imports this package. Its task code is pickled by value with each job, so executors need
only numpy, pyarrow, xxhash, zstandard and tokenizers, not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
