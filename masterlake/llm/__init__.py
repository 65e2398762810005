"""Operators that turn a raw text corpus into training data for language models.

No other part of the library imports this package. Its Python kernels are pickled by value and shipped with the tasks
that call them, so executors need numpy, pyarrow and the text libraries, but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
