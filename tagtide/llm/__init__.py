"""Text preprocessing for language-model training: filtering, deduplication and tokenisation.

Operators take a DataFrame with the columns ``doc_id`` and ``text`` (or ``url``). Unless documented
otherwise, they return every input row with its other columns unchanged, and a result column
replaces an input column of the same name. Bytes that are not valid UTF-8 are read as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
