"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its own general interface, and below it the job that
applies the operator to the tables of a folder: ``job(spark, root) -> DataFrame``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Tasks run this package's functions in Python workers; pickling them by value ships them
# with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
