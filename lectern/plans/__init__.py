"""End-to-end jobs: each ``name(spark, base_dir, ...)`` reads the tables it
needs from ``base_dir`` and returns the result DataFrame (lazily, except where
the job must write or iterate). Beside each job, where the result can be
stated in SQL, a ``*_SQL`` constant gives the same result in DuckDB's dialect
over views named after the tables; the tests compare the two."""
