"""plowline: snow-haulage analytics on Apache Spark.

Trips, work orders (tickets), contracts and gate-camera events of a city's
snow-removal operation are turned into daily rollups, time series,
leaderboards, violation breakdowns, contractor / driver / vehicle / area KPIs,
contract budget tracking and camera telemetry, with rows restricted to what a
caller's organization may see.  Every report is a lazy DataFrame built from
Spark's own operators; see :mod:`plowline.jobs` for the entry points.
"""

__version__ = "0.1.0"
