"""zipscope: ZIP-level housing-market analytics on Spark.

Reads a national ZIP-level tracker, selects markets by state and metro word,
summarises each ZIP's newest N periods, writes dashboard feeds, keeps an
append-only log of generated market commentary, and refreshes its tables
with Structured Streaming as new snapshot files land.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run inside tasks travel with their code, so executors need no
# copy of this package on their own import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
