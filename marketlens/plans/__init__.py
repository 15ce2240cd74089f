"""The jobs: each ``(spark, folder) -> DataFrame`` over the tables stored in ``folder``."""
