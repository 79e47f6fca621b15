"""Incremental ingestion and stateful streaming operators."""
