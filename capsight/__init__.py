"""capsight: capacity monitoring and forecasting for fleets of storage volumes on Spark.

The library turns raw monitoring samples into regular utilisation series, raises
threshold alerts, trains one sequence forecaster per series across the cluster and
keeps the stores, logs and reports that a recurring capacity-planning cycle needs.

Layout:

* ``sources``    - table readers with fixed schemas, the JDBC extraction and the stores.
* ``functions``  - column expressions (rounding, name parsing, alert text).
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``models``     - the per-series forecaster and its grouped training and scoring.
* ``streaming``  - the recurring ingest as a Structured Streaming job.
* ``plans``      - ready-made jobs of ``(spark, data_dir)`` over a folder of tables.
"""

__version__ = "0.1.0"
