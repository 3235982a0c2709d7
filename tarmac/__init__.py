"""Flight punctuality analytics on Apache Spark.

The package answers questions about scheduled flight legs (airport traffic,
mean delays, carrier and route rankings, best two-leg itineraries) as lazy
DataFrame plans, ingests zipped monthly on-time archives into a
date-partitioned flight table, and keeps the same answers current over a
stream of daily flight files with Structured Streaming.

Layout:

* ``tarmac.schema`` - the flight, line and archive schemas.
* ``tarmac.functions`` - Column expressions (time padding, leg delay,
  labels, number checks, line encoding).
* ``tarmac.operators`` - DataFrame -> DataFrame analyses.
* ``tarmac.sources`` - archive ingest, line decoding, daily-file tables.
* ``tarmac.sinks`` - stored result tables and keyed serving tables.
* ``tarmac.streaming`` - streaming sources and stateful jobs.
* ``tarmac.plans`` - end-to-end jobs over a folder of input tables.
"""

__all__ = ["schema", "functions", "operators", "sources", "sinks", "streaming", "plans"]
