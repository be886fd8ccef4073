"""Every job and report, exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables listed in ``gridtally.schemas.DATASET_TABLES``. It is treated as read-only:
jobs that modify tables work on copies in a new folder under ``spark.checkpoint.dir``.

The ``*_SQL`` constant next to a query is its DuckDB SQL equivalent, and the tests compare their results.
"""
