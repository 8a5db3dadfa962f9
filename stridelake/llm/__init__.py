"""Text corpus preparation for language model training: filtering, deduplication, privacy, mixing and tokenisation.

Operators take documents with `doc_id` and `text` columns. Operators that add columns preserve all rows and
other columns, and overwrite any existing column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
