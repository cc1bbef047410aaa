"""Operators that prepare a text corpus for language model training.

All operators follow these conventions. See each docstring for operator-specific behavior.

* Text is never truncated, and null text is treated as an empty string.
* Empty input produces an empty result with the usual schema.
* Operators that add columns preserve all input rows, including duplicates, and all other columns.
  Output columns overwrite input columns of the same name. Temporary columns never collide.
* Reused intermediate results are written to ``spark.checkpoint.dir``, and no result depends on
  partitioning, so losing an executor only affects run time.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
