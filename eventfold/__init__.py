"""eventfold: product analytics over a multi-tenant event log, on Spark.

Subpackages:
  sources    readers for source tables and the writable warehouse layout
  functions  column expressions shared by operators
  operators  pure DataFrame transformations (rollups, reports, ingest steps, tenancy)
  plans      jobs that read and write tables (ingest, lifecycle, rollups, backups)
  streaming  Structured Streaming versions of ingest and the daily rollups
"""
