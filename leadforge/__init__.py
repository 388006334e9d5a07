"""leadforge: account scoring and sales-lead prioritisation on Apache Spark.

The package turns raw marketplace extracts (supplier accounts, metric
snapshots, click logs, bids, hand-kept name lists, call lists and member
sign-ups) and a consumer-credit sample into scores, training tables, models,
ranked call lists and campaign back-tests.  Everything is a DataFrame
transformation or a ``pyspark.ml`` pipeline, so the same code runs on a
laptop and on a cluster.

Sub-packages:

* ``sources``   - declared table schemas, readers, sinks and keyed tables.
* ``functions`` - Column helpers (time repair, tenure, points rules, ...).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs over a folder of tables, one per report.
* ``streaming`` - Structured Streaming jobs over the click log and sign-ups.
"""

__version__ = "0.1.0"
