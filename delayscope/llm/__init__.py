"""Operators for preparing language-model training data: chat formatting,
repeated-text removal, token files, near-duplicate joins, sharding, mixing,
benchmark decontamination, embedding duplicates, language-model scoring and
quality selection.  Each module holds one operator over DataFrames and the job
that applies it to the tables of a data folder."""
