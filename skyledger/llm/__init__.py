"""Prepare text for training language models: filter, deduplicate, tokenize and pack it.

Operators take and return DataFrames. Documents have an integer `doc_id` and a `text`. Unless
documented otherwise, null text is treated as empty, rows with null or duplicate ids are processed
normally, empty input produces empty output, and other columns are ignored. An operator that adds
columns overwrites existing columns with the same names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
