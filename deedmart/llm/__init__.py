"""Operators that prepare a text corpus for training language models. No other subpackage depends on this one."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
