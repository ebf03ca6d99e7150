"""Declared schemas, table loading, change-log ingest and catalog snapshots."""
