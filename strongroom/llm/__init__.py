"""Text preprocessing operators for language model training.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, all operators follow these rules:

* Null text is treated as an empty string, and text is never truncated.
* Rows with a null ``doc_id`` cannot be identified in the output and are skipped.
* Rows with the same ``doc_id`` are one document, whose text is ``max(text)``. Operators that
  compare documents count and return it once; row-wise operators return one row per input row.
* Other columns are never read, so they cannot cause name collisions.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
