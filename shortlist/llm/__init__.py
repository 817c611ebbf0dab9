"""Operators that turn raw documents and web pages into training data for language models.

Nothing else in ``shortlist`` depends on this package. Its executor-side code is pickled by value
with each job, so executors need its third-party dependencies but not ``shortlist`` itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
