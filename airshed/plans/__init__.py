"""End-to-end jobs; each ``(spark, root)`` function reads the data folder."""
