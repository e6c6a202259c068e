"""Text preparation for language model training: filtering, deduplication, mixing and formatting.

Nothing else in the library depends on this package. Its code is pickled by value with each task,
so executors need NumPy, PyArrow, zstandard, regex and the tokenizer library, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
