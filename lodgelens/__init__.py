"""Short-term rental market analytics on Apache Spark.

Listings, a nightly availability calendar and guest reviews go in; cleaned and
enriched listings, market statistics, rankings, competitive positions and the
tables behind charts and dashboards come out.  Every transformation is a plain
``DataFrame -> DataFrame`` function built from Spark SQL built-ins, so Catalyst
plans it and the work is spread over the cluster.
"""

__version__ = "0.1.0"
