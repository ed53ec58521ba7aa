"""Runnable jobs: each takes ``(spark, tables_dir)``, reads the named tables
from that folder and returns its result as a DataFrame."""
