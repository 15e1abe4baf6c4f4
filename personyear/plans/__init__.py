"""Jobs over an extract folder, each a function of ``(spark, tables_dir)``."""
