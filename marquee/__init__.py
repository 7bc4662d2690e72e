"""marquee: movie-ratings analytics and partitioned rating layouts on Spark.

Every job takes a ``SparkSession`` and paths, builds a DataFrame plan, and
leaves the physical strategy to Catalyst and adaptive execution.  Modules:

* ``marquee.sources``    declared schemas, table readers, the ``::`` line parser,
                          stored tables and text sinks
* ``marquee.functions``  column expressions shared by jobs (range buckets,
                          partition labels, distributed ordinals)
* ``marquee.operators``  analytical queries, the recommender, integrity checks,
                          generic join and sort, de-duplication and upserts
* ``marquee.plans``      multi-step jobs: layouts, lookups, inserts, audits,
                          schema load and the analytics report
* ``marquee.streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
