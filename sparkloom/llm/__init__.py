"""Preparation of training text: filters, duplicate removal, scoring, mixing and sharding.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run in executors travel with the job, so the package need not be installed there.
register_pickle_by_value(sys.modules[__name__])
