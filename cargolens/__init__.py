"""cargolens: shipment lead-time analytics on Spark.

Every public function takes and returns Spark DataFrames.  The layout:

* ``sources``    – reading the raw tables (workbook orders, lookups, uploads, live records)
* ``functions``  – column expressions and reusable skew-safe building blocks
* ``operators``  – the analytics themselves (cleaning, summaries, features, models ...)
* ``plans``      – runnable jobs ``job(spark, data_dir, **params) -> DataFrame``
* ``streaming``  – Structured Streaming jobs over the live shipment feed
"""

__version__ = "0.1.0"
