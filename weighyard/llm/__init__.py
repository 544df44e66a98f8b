"""Operators that prepare text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; `queries` applies them to a folder
of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
