"""Operators that turn a text corpus into training data for language models.

They take *documents*: a DataFrame with an integer ``doc_id``, a ``text`` and any other columns. Reports read only
the columns they name, and filters preserve the input columns exactly, so extra columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
