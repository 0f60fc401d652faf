"""Ready-made jobs.  Each public function takes ``(spark, data_dir)`` where
``data_dir`` holds the registry tables as ``<name>.parquet``, and returns a
lazy DataFrame."""
