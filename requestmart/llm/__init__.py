"""Operators that prepare text corpora for training language models.

Functions that run on executors are sent there with their code, so the package
needs to be installed on the driver's machine only.
"""

from pyspark import cloudpickle

import requestmart

cloudpickle.register_pickle_by_value(requestmart)
