"""basketlab: retail order-line analytics on Spark.

The library profiles and cleans grocery order lines, reports on purchasing and
reordering, mines order baskets for association rules, trains and explains
reorder classifiers and tests which order factors drive reordering.  Every
operator is a plain function over Spark DataFrames, so the work is planned by
Catalyst and runs on the executors; only model-sized values reach the driver.

Layout:

* ``sources``    -- declared schemas, readers, quarantine and keyed upserts
* ``functions``  -- column expressions (cleaning, calendar labels, keyed draws)
* ``operators``  -- DataFrame -> DataFrame building blocks
* ``plans``      -- end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  -- Structured Streaming versions of ingest and reports
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
