"""Jobs: functions of ``(spark, data_dir)`` that wire tables, operators and outputs together.

A job that writes output also takes ``lake_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job can be expressed in plain SQL, a reference query (in
DuckDB's dialect) follows it as a constant, and the tests check that their results match.
"""
