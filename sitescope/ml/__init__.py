"""Models. Functions that run in Python workers travel with the job, so workers need no installed copy."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
