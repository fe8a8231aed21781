"""Operators that prepare text and vectors for training language models.

Python code that runs inside Spark tasks is sent along with the tasks, so
executors need NumPy and PyArrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
