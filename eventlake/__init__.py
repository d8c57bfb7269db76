"""PySpark jobs that ingest, sandbox and analyse sensor events and property sales that arrive as files."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side Python functions by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
