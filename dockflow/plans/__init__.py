"""End-to-end jobs. Each job is a function of ``(spark, source_dir)`` that reads
the raw tables from ``source_dir`` (one Parquet table per input), writes the
stage tables it owns, and returns its result as a DataFrame."""
