"""Library tests. Test helpers run in Spark tasks, so they are pickled by value like the library."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
