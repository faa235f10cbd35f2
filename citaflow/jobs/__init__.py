"""Runnable jobs: each takes ``(spark, data_dir)`` and performs its storage steps."""
