"""Operators that turn a raw text corpus into training data for language models.

``documents`` defines their shared input contract. ``queries`` applies each operator to a directory
of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
