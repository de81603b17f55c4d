"""Named jobs: each binds operators to the raw tables under a base folder.

Every job is a function ``(spark, base_dir, **params) -> DataFrame`` that reads the
Parquet tables it needs from ``base_dir`` and returns its result lazily, except
jobs whose purpose is to write (sinks, loads, streams), which write first and
return what they wrote, read back. Where the result can be stated in SQL, the
module also carries that statement as a constant named after what it computes.
"""
