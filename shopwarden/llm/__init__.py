"""Text preprocessing for LLM training: filtering, deduplication, scanning and packing.

Operators expect `doc_id` and `text` columns. The rest of the library does not depend on them.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
