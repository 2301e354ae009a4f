"""Jobs that prepare text, embedding and web-page tables for training language models.

Every operator is a Spark job over whole tables: it takes DataFrames, returns DataFrames and keeps
intermediate tables in the session's shared checkpoint folder. ``queries`` holds the ready-made
jobs that read a data folder. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Task code travels with the job, so executors need the Python libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
