"""Training data preparation for language models: deduplication, filtering, mixing and encoding.

All operators follow the same conventions. Null text is treated as an empty string. Rows with the
same id and text are duplicates of one document and get the same result. An output column replaces
an input column of the same name; other input columns never affect a result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
