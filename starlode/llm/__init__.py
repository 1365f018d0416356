"""Text preprocessing for LLM training: filtering, deduplication, formatting and packing.

Operators take DataFrames, read only their documented columns, and process whole texts. Nothing
else in the library depends on this package.

The package is pickled by value and shipped with each task, so it does not need to be installed on
executors. Executors do need NumPy and PyArrow, plus ``tokenizers`` and ``tiktoken`` for packing
and token counting.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
