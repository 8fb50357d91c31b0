"""Card-uptake propensity modelling on Spark.

Turns raw customer, account and transaction extracts into a per-customer
feature table, splits it repeatably, trains and stores logistic-regression
and boosted-tree models, scores tables in batch with stored or imported
models, and reports classification metrics, diagnostics and data profiles.
Every step is a DataFrame plan that Spark distributes; only model-sized
state (coefficients, fitted bounds, tree nodes) ever reaches the driver.

Sub-packages:

* ``sources``   -- raw table readers with declared schemas, stores and sinks
* ``functions`` -- reusable column expressions (statistics, hashing, JSON)
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``plans``     -- the jobs that compose operators over the bank tables
* ``streaming`` -- incremental versions of selected roll-ups
"""

import sys

from pyspark import cloudpickle

from propensity import model_spec

# Python-side steps (model decoding, batch scoring) are shipped to executors
# by value, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["model_spec"]
