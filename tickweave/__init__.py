"""tickweave: market and macroeconomic forecasting data work on Apache Spark.

The package lands raw daily stock bars, index levels and macro observations,
aligns mixed-frequency series onto a trading-day spine, derives time-series
features, splits chronologically, trains boosted-tree models with Spark MLlib
and evaluates forecasts. Every step is a DataFrame transformation, so the work
is planned by Catalyst and spread over the cluster by Spark.

Subpackages:

- ``sources``: declared schemas, landing (dedupe, newest fetch wins,
  quarantine), scans, CSV round trips and in-place merges.
- ``functions``: small column expressions shared by the operators.
- ``operators``: reusable DataFrame operators (windows, alignment, profiling,
  splitting, scaling, metrics, models).
- ``plans``: the forecasting job's datasets and experiments composed from the
  operators.
- ``streaming``: Structured Streaming jobs that keep landed tables current.
"""

__version__ = "0.1.0"
