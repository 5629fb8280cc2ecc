"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- null ids sort last;
- extra columns are passed through, except that an output column replaces one of the same name;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
