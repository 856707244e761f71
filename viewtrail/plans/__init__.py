"""End-to-end jobs: ingest, stored-table management, reports, analytics."""
