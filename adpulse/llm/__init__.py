"""Operators that prepare text corpora for training language models.

Functions of this package travel to the executors with their code, so only its public
dependencies need to be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
