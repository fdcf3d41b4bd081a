"""Operators that prepare training text: quality, repetition, leakage, tokens and storage.

Each module holds one operator: it takes and returns DataFrames and names in its docstring
what it does with missing text, repeated rows and empty tables. ``jobs`` applies them to the
``documents`` and ``pages`` tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel inside the tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
