"""Query entry points: functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` contains the raw feeds as Parquet. An entry point that runs a job writes its tables to a
temporary warehouse under `spark.checkpoint.dir`. To retain the tables, call the same job in
`tillhouse.jobs` with your own warehouse.
"""

from datetime import date

# Default as-of date for date-dependent entry points. It is fixed so that results are reproducible.
RUN_DATE = date(2025, 12, 31)
