"""Prepare a text corpus for training language models: filter, deduplicate, mix and tokenize it.

Operators take a DataFrame of documents and append columns to it. Those that shuffle instead return
each input row as a ``row`` struct alongside their results. ``queries`` applies the operators to a
directory of tables. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Serialize this code with each task's closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
