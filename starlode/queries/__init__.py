"""Predefined queries over a data folder, each a function of ``(spark, folder)``.

A query reads its tables from the folder (see ``starlode.sources.tables``) and runs operators or
a job with the default settings. Any output files go to this run's scratch space in
``spark.checkpoint.dir``; call the job directly to keep them.

Where a result can be expressed in SQL, a constant next to the query holds a simple reference
implementation in DuckDB's dialect, not optimized for scale. The tests compare the two.
"""
