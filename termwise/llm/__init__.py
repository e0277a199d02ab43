"""Corpus preparation for language model training: scanning, filtering, deduplication and packing.

Operators take documents as a DataFrame with an integer `doc_id` and a string `text`. They ignore
all other columns, regardless of name, and treat null text as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
