"""Operators that prepare text corpora for language-model training.

Their task functions travel with the tasks, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
