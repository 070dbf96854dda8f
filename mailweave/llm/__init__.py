"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with a ``text`` column, plus ``doc_id``, ``lang`` or ``source`` where
documented. Unless its docstring says otherwise, an operator

* returns one row per input row, including duplicates, and no rows for empty input;
* preserves all input columns, overwriting any that share a name with an output column;
* treats null text as empty and never truncates text, regardless of length.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
