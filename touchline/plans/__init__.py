"""Runnable jobs and reports.

Every public function here takes ``(spark, root)``, where ``root`` is the folder
holding the feed's tables (``<root>/<name>.parquet``), runs one job or report
over the whole tables, writes what the job is meant to write below the
session's warehouse folder, and returns the result as a DataFrame.
"""
