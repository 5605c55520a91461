"""Operators that prepare text corpora for language-model training.

Functions of this package that run inside tasks travel with the job, so the
executors need numpy and pyarrow but no copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
