"""Text corpus preparation for language model training. See README.md in this directory for usage.

Operators take DataFrames; documents have ``doc_id`` and ``text``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
