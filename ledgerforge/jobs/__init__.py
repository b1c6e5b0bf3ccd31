"""Ready-to-run jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the project's tables as
``<name>.parquet`` datasets.  The jobs wire the operators together exactly as
a scheduled job would, so they double as documentation of the data flow.
"""
