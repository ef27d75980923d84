"""Entry points for all jobs and reports. Each takes ``(spark, tables_dir)`` and runs on recorded tables.

Jobs replay recorded host responses instead of using the network. All output goes to new directories
under ``spark.checkpoint.dir``; the input tables are never modified.
"""
