"""Operators that prepare text corpora for language-model training.

Functions of this package that run in Python workers travel with the job, so a
cluster needs no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
