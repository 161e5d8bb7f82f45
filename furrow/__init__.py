"""furrow: Spark jobs for farm-supply sales and field-sensor telemetry.

The package turns the two feeds of a small farm-supply business -- sales
records and IoT sensor readings -- into Spark DataFrame jobs that run the
same way over tables and over streams:

* ``functions``  column expressions (message parsing, price decoding, alert rules)
* ``sources``    readers and writers for topic logs, relational tables and Avro
* ``operators``  DataFrame -> DataFrame transforms and aggregations
* ``streaming``  Structured Streaming jobs with checkpoints and idempotent sinks
* ``plans``      ready-made jobs that take ``(spark, data_dir)`` and return a DataFrame
"""

__version__ = "0.1.0"
