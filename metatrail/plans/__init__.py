"""Batch jobs: each reads its tables, runs operators, writes its outputs and returns its result.

Every job is called as ``job(spark, source, **options)``; see ``sources.tables.SourceTables`` for
the supported sources. Jobs that write take an ``output`` folder and fall back to a new folder under
``spark.checkpoint.dir``.

The ``*_sql`` modules contain the DuckDB reference queries that the tests compare job results with.
"""
