"""Operators that turn a raw corpus into training data for language models.

Documents are rows with a long `doc_id` and a string `text`. Operators read only their documented
columns, so other columns can have any name. When an operator adds columns to its input, they
replace existing columns of the same name.

Task code is pickled by value, so executors need the third-party dependencies but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
