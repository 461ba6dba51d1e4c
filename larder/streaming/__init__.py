"""Structured Streaming jobs: bounded ingest, archiving, staging, deduplication, upserts and incremental loads."""
