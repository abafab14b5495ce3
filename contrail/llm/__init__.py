"""Operators that prepare text and vectors as training data for language models.

Each module holds one operator on DataFrames with its own parameters; ``queries``
holds jobs ``(spark, tables_folder) -> DataFrame`` that run them on the document,
page and embedding tables. Nothing else in the package depends on this one.
"""

import sys

from pyspark import cloudpickle

# Functions run inside tasks travel with their code, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
