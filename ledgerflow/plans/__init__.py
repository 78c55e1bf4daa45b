"""Jobs over stored tables: each takes (spark, folder of tables) and returns a DataFrame.

``acquire`` (publication index and downloads), ``convert`` (filings to facts),
``clean`` (exported fact files), ``analyse`` (pivot, typing, coverage) and
``vectors``. ``sql`` holds the fragments of the DuckDB reference SQL the
tests compare the jobs with.
"""
