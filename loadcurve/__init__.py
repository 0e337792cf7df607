"""loadcurve: keyed hourly time series on Apache Spark.

The package lands paged API data as JSON Lines, loads it into a bronze table
with row lineage and a rescue column, types, deduplicates and quality-flags
the readings (silver), rolls them up by UTC day and month (gold), ranks series
by year-over-year and compound growth, and back-tests naive baseline
forecasts.  Every operator is a lazy ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst plans it and the work is spread over
the cluster.

Sub-packages:

* ``functions``  column expressions shared by the operators (hour parsing,
  number parsing, UTC calendar buckets, rounding, JSON line decoding).
* ``sources``    landed lines to bronze, the paged API data source, tables.
* ``operators``  cleaning, quality, rollups, growth, forecasts, fetch audits.
* ``plans``      the layered job and one function per named report.
* ``streaming``  incremental bronze, latest readings and daily rollups.
"""

__version__ = "0.1.0"
