"""Operators that turn a raw crawl into training data for language models.

Each module implements one operator as a DataFrame transformation; ``queries`` applies them to
stored tables. Code that runs in Python workers is pickled by value with the task, so executors need
NumPy, PyArrow and tokenizers installed, but not this library.

All operators follow two rules. An output column overwrites any input column of the same name, and
unrelated input columns never affect the result. Data that outlives a Spark job is materialized
under ``spark.checkpoint.dir``, so losing an executor only requires retrying its running tasks.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
