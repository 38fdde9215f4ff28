"""Jobs: each reads the monitoring tables under a base folder and composes the operators.

Every job is a function ``(spark, tables_dir, **params) -> DataFrame``.
"""
