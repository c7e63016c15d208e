"""NumPy and Arrow helpers that run on executors, one batch or partition at a time.

They import nothing from the rest of the library and are pickled by value, so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
