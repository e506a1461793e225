"""Text corpus preprocessing for language model training.

Each operator has its own module, and ``queries`` applies them to stored tables. Nothing else
in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed. These functions
# must therefore reference names imported from its modules, not the modules themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
