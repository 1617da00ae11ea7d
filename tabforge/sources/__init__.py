"""Table I/O: schemas, Parquet, CSV, raw text deliveries and job outputs."""
