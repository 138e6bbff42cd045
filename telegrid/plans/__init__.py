"""Predefined queries over a mission's data directory: functions of ``(spark, data_dir)`` that return a DataFrame.

They run the operators and jobs with the mission's standard settings. Queries that write tables use a new
directory under ``spark.checkpoint.dir``. Each module has a matching ``*_sql.py`` with equivalent plain
DuckDB SQL, which the tests use as the reference implementation.
"""
