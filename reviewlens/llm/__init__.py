"""Text corpus preparation for language model training.

Each module implements one DataFrame-to-DataFrame operator; ``queries`` applies them to the tables
in a data directory. Operators that return their input columns pass extra columns through, and an
output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
