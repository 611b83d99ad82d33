"""The queries: each is a function of input DataFrames returning a lazy DataFrame,
plus a ``run_*`` entry taking ``(spark, folder)`` that reads the tables from
``folder`` and applies it."""
