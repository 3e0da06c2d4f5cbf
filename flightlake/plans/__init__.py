"""Composed jobs: ingest, feature table, refresh and merge, training, scoring,
and the named reports, each reading tables from a data folder."""
