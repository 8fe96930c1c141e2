"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: quality scores, language identification, near-duplicate
detection, personal data, rule and perplexity filters, mixing sources, sharding, chat
formatting, packing and vector search. ``queries`` applies them to a folder of tables.

The functions that run in Python workers travel with each task by value, so executors
need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
