"""I/O for CSV exports, staging tables, upsert tables and the shared workspace."""
