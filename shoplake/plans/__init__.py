"""Whole jobs. Each public job takes ``(spark, tables_dir)`` (the folder that
holds the landing tables) and returns a DataFrame; the DataFrame-level
functions they compose live in ``operators`` and ``functions``."""
