"""Operators that prepare text for training language models.

Unless documented otherwise, operators take documents with an integer `doc_id` and a `text` column,
and treat null text as empty. Operators that return documents preserve all other columns, regardless
of name, and overwrite only their documented output columns. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
