"""Vectorised numpy helpers that run inside tasks, on one Arrow batch at a time.

They are pickled by value with each task, so executors need numpy and pyarrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
