"""Text corpus preparation for language model training: scoring, deduplication, sanitization, search and mixing.

Operators take documents with the columns `doc_id` (bigint) and `text`. Those that return the input rows preserve all
other columns, but overwrite any with the same name as an output column. Texts are never truncated, and empty input
produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
