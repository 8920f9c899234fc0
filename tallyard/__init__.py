"""Election results on Spark: from raw count files to a warehouse, reports, checks and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers that run on executors by value, so the package only has to
# be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
