"""Text corpus preparation for language model training.

Operators take and return DataFrames. A document table has an integer ``doc_id`` column and a
``text`` column. Other columns can have any name and are read only if an operator says so. Texts
are never truncated on read, and empty input produces empty output. ``reports`` applies each
operator to a directory of tables.

Code that runs inside tasks is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
