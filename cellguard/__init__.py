"""cellguard: data-quality operators for large tables of messy text, on Spark.

The package profiles, cleans, cross-checks and deduplicates text tables as
lazy DataFrame operators.  It never deletes a row and never invents a value:
repairs that do not validate keep the original, and uncertain cases go to a
review table.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (the LCS scorer,
# the HTML and CSV readers) are pickled by value, so executors need no copy
# of the package on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
