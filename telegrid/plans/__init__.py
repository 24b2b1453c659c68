"""End-to-end jobs over a folder of tables, each ``f(spark, folder) -> DataFrame``."""
