"""Incremental jobs: streaming bronze ingest, latest readings, daily rollups, upserts."""
