"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``queries`` applies them to the tables of a
folder.  Functions that run in executor Python workers are shipped with the
tasks (pickled by value), so executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
