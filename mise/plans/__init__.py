"""The service's jobs.  Each public ``*_job`` function takes ``(spark, root)``,
reads the raw tables under ``root`` and returns a DataFrame; the building blocks
they compose take and return DataFrames so they can be reused on streams."""
