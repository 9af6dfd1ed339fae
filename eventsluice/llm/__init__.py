"""Text corpus preprocessing for LLM training: deduplication, filtering, scoring, counting and data mixing.

Operators take a DataFrame with ``doc_id`` and ``text``. ``queries`` applies each to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
