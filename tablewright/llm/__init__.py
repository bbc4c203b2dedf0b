"""Operators that prepare a text corpus for training language models.

They share these conventions:

* Documents are rows with an integer ``doc_id`` and a string ``text``. Both are nullable, and
  neither has to be unique.
* Scoring and labelling functions return one row per input row, with their own output schema. They
  ignore all other input columns, so column names cannot collide with the output.
* Filtering and sampling functions preserve the input schema.
* Empty input produces an empty result with the usual schema.
* Randomness comes from hashing the data with a seed, so reruns and task retries are deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
