"""Text corpus preparation for language-model training: filter, deduplicate, mix, encode, search.

Unlike the warehouse jobs, these operators run NumPy and Arrow code inside their tasks. That code
is pickled by value, so the package doesn't need to be installed on the executors.
"""

from pyspark import cloudpickle

import starforge

cloudpickle.register_pickle_by_value(starforge)
