"""gridlens: Spark-native analytics for industrial electricity and emissions metering.

From interval readings of one meter or a whole fleet, gridlens derives power, power
factor and carbon intensity; produces KPIs, daily and hourly profiles, correlations and
distribution summaries; estimates the effect of power-factor correction and of shifting
load to cleaner intervals; and trains, backtests and runs daily energy and CO2 forecasts.

Every operator is a ``DataFrame -> DataFrame`` function keyed by meter (or site, or the
whole fleet), so one plan covers any number of meters.  Sub-packages:

* ``sources``   - reading landed batches and uploaded CSV exports, merging corrections.
* ``functions`` - column expressions shared by the operators (clips, safe sums, parsing).
* ``operators`` - preparation, rollups, profiling, ranking, what-if scenarios, features,
  models and forecasts.
* ``plans``     - whole jobs over a folder of tables, one function per job.
* ``streaming`` - Structured Streaming upkeep of the merged and rolled-up tables.
"""

__version__ = "0.1.0"
