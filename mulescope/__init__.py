"""mulescope: account-risk (money-mule) analytics on Spark DataFrames.

The package turns raw account and movement exports into typed tables, a per-account
master table, behaviour features, drift statistics, Spark ML risk models, evaluation
metrics and review queues. Every operator is a lazy ``DataFrame -> DataFrame`` (or
``Column -> Column``) function, so Catalyst plans the whole job.

Layout:

* ``functions``  column expressions: text cleaning, parsing, categories, statistics
* ``sources``    readers and writers for exports and tables
* ``operators``  DataFrame operators: cleaning, ledger, features, drift, evaluation, models
* ``plans``      multi-step jobs: preprocessing run, incremental ledger and master
* ``streaming``  Structured Streaming jobs over arriving extract files
* ``jobs``       one function per named query, taking ``(spark, tables_dir)``
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so that a cluster needs no
# copy of this package on its nodes.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
