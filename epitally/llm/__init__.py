"""Text corpus preparation for language-model training: cleaning, deduplication, token counting and packing.

Operators take and return DataFrames. Document operators require an integer ``doc_id`` column and a ``text`` column.
When an operator passes other input columns through, an output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
