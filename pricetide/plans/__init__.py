"""Runnable jobs: each function takes ``(spark, tables_dir)``, reads the stored
tables it needs with their declared schemas and returns the result DataFrame.
Jobs with side effects also have a ``*_job`` variant that writes snapshots."""
