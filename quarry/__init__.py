"""quarry: search, relevance and observability analytics as Spark DataFrame jobs.

Every public job takes a SparkSession and the folder that holds the input
tables, and returns a DataFrame; the heavy lifting is declared with the
DataFrame API so Catalyst can prune, push down and pick join strategies.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python helpers used inside tasks (pandas UDFs, mapInPandas functions) are
# shipped to the workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
