"""Text preprocessing for language models: extract, filter, deduplicate, mix, format and tokenize.

Every operator takes DataFrames and returns a DataFrame. See this package's ``README.md`` for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
