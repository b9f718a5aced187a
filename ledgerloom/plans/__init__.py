"""Pipelines that keep stored tables up to date: ingestion, incremental refreshes and the nightly run."""
