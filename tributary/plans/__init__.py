"""The named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder holding one ``<feed>.parquet`` per feed.
"""
