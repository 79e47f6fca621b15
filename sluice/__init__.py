"""sluice: turn messy operational extracts into analytics tables on Spark.

Bronze ingestion with lineage and schema evolution, rule-based validation
with quarantine tables, deterministic deduplication and streaming upserts,
nested-record flattening, config-driven reconciliation of differently shaped
feeds, and personal-data separation and masking, composed into a billing job
and a finance job.
"""

__version__ = "0.1.0"
