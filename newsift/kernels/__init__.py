"""Vectorized kernels that run in Python workers, one Arrow batch at a time.

They are pickled by value with the task, so executors need NumPy, PyArrow, tokenizers and ONNX
Runtime installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
