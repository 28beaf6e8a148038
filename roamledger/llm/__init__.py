"""Text preprocessing for language model training: filtering, deduplication, scoring and encoding.

The operators take documents with the columns ``doc_id`` and ``text``. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only its dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
