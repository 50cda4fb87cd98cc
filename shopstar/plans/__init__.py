"""The named analyses. Each is a function of ``(spark, data_dir)`` that returns a lazy DataFrame."""
