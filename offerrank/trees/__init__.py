"""Train tree ensembles from histograms that Spark aggregates over blocks of binned rows, producing MLlib models.

Sampling is determined by row content and all sums are exact, so models are independent of file layout and task count.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only NumPy and Arrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
