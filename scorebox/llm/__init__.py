"""Text preprocessing for LLM training: filtering, deduplication, scanning, search, formatting and packing.

Documents are rows with an integer `doc_id` and a `text` column. Operators that add columns overwrite existing columns
of the same name and preserve all others. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
