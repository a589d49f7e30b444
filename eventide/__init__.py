"""Event-time analytics on Spark.

The package turns raw event tables (user behaviour, web access logs, ad
clicks, logins, order events, payment receipts, sensor readings and text
lines) into the analyses a data team runs on them: traffic windows and
trending items, click caps and blacklists, failed-login bursts, order
timeouts, payment reconciliation and sensor monitoring.

Everything is written with the DataFrame API so Catalyst plans it; the
few order-dependent operators that Spark lacks are built from window
functions over bounded chunks, so that no single key has to fit in one
task.

Sub-packages:

* ``sources``   - typed table readers, raw-line parsers, stream replays.
* ``functions`` - column expressions and registered UDF / UDTF.
* ``operators`` - reusable DataFrame -> DataFrame operators.
* ``plans``     - the analyses, each a function of (spark, data_dir).
* ``streaming`` - Structured Streaming forms of the analyses.
* ``sinks``     - file, relational, key-value and document writers.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "sinks"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python tasks (pandas maps, table functions, stateful processors) get the
# package's functions by value, so executors need no separate install.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
