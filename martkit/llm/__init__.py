"""Operators for preparing language-model training data with Spark.

Functions that run on executors are sent with their code, so this package has to be installed
only where the job is started.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
