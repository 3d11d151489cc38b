"""Runnable jobs: each takes ``(spark, base_path)``, reads the tables under
``base_path`` with their fixed schemas and returns the job's result.

Jobs that publish tables write them under the session's shared folder
(``spark.checkpoint.dir``) and return what was written, read back.
"""
