"""LLM training data preparation: labeling, deduplication, formatting and packing.

Each input row is a separate document, even if its ``doc_id`` is null or duplicated. Null text is
treated as an empty string. ``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
