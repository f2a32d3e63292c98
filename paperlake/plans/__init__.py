"""Whole jobs (ETL, analytics, index builds) and the named queries built from them."""
