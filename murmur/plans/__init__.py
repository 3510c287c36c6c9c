"""Jobs: each reads a data folder (one Parquet dataset per table) and returns a DataFrame.

Every job takes ``(spark, data_dir, **parameters)``.  Jobs that must write
(tables, exports, graph versions) take an ``out_dir`` and default to a fresh
folder under the cluster's checkpoint folder.
"""
