"""Address and territory analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python helpers that run on executors are serialized with each task
# and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
