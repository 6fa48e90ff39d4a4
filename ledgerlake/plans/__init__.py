"""Named jobs. Each takes ``(spark, data_dir)``, where ``data_dir`` holds one ``<table>.parquet``
per input table, and returns a DataFrame. Jobs that write put their tables in a fresh folder under
the session's ``spark.checkpoint.dir`` and return what they read back."""
