"""ledgerforge: batch data quality and dimensional warehousing on Spark.

Two workloads share this package:

* a file-fed transaction flow: delivered CSV files are ingested into Bronze
  Parquet with lineage, validated into Silver accepted and rejected sets with
  reason codes, and summarised into account analytics and Gold reports;
* a sales warehouse fed by full-then-incremental source extracts: staging
  upserts with change detection, slowly changing dimensions, point-in-time
  fact keys, constraint checks and an all-or-nothing, logged run.

Every operator is a function from DataFrames to DataFrames built on the public
DataFrame API, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
