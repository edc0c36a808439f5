"""Operators that prepare a text corpus for training language models.

Documents have an integer ``doc_id`` column and a ``text`` column. Reporting operators read only the columns
they reference. Operators that return the documents themselves pass all other columns through, overwriting any
input column with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
