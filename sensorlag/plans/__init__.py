"""Named jobs: each takes ``(spark, data_dir)``, reads the delivered tables and returns a table."""
