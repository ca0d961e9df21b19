"""Scanfold: send scanned documents to an extraction service and process the results on Spark.

Package layers, from lowest to highest:

- ``functions``: column expressions for paths, JSON envelopes, CSV text and PDF metadata.
- ``sources``: file trees, input tables, the job ledger and crash-safe output tables.
- ``operators``: DataFrame-to-DataFrame transformations.
- ``service``: the extraction service, live or replayed from its logs.
- ``plans`` and ``streaming``: restartable jobs that write files and tables.
- ``queries``: every report and job, bound to a directory of input tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
