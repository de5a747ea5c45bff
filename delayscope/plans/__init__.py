"""The named jobs.  Each public job takes ``(spark, data_dir)``, reads the tables
it needs from ``data_dir`` and returns a lazy DataFrame (model jobs fit their
models first).  The building blocks they call take DataFrames, so the same
logic runs on any source."""
