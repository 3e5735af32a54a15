"""Operators that prepare text for training language models.

All operators take a DataFrame with ``doc_id`` and ``text`` and handle edge cases consistently:

* Null text is treated as empty. Text is processed in full, regardless of length.
* IDs may be null or duplicated. Reports contain one row per input row.
* Empty input produces an empty result with the usual schema.
* Other columns are never read, so their names do not matter. Filters pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
