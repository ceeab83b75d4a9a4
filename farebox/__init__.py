"""farebox: Spark-native analytics for for-hire trip earnings.

Sub-packages:

* ``sources``   -- typed readers and writers of the trip, weather, holiday and zone tables
* ``functions`` -- column expressions (calendar parts, earnings, labels, geometry, hashing)
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (filters, trims, encoders, reports, models)
* ``plans``     -- the study's end-to-end jobs, each a function of ``(spark, data_dir)``
* ``streaming`` -- the cleaning rules and running summaries as Structured Streaming jobs
"""

__version__ = "0.1.0"
