"""The composed recommender and the named jobs, each ``(spark, folder) -> DataFrame``."""
