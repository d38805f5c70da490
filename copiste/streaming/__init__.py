"""Incremental jobs that keep results current while result files arrive."""
