"""Text preparation for language model training: filtering, deduplication, mixing, formatting and packing.

Operators take a DataFrame with the columns ``doc_id`` (an integer) and ``text``. Unless documented otherwise:

* Null text is treated as empty, and an empty input produces an empty result.
* Documents are ordered by ``doc_id`` ascending, with nulls last.
* Operators that return documents pass all other columns through, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
