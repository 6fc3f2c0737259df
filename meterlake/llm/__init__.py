"""Operators that turn a text corpus into training data. Nothing else in the library depends on them.

See ``README.md`` in this directory for each operator's behavior and cost.
"""

from pyspark import cloudpickle

import meterlake

# Pickle task code by value, so executors need only the third-party packages installed and not this library.
cloudpickle.register_pickle_by_value(meterlake)
