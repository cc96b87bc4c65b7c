"""End-to-end jobs; each ``run_*`` function takes ``(spark, tables_dir)``."""
