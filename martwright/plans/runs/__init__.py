"""End-to-end pipeline runs from CSV files to marts, plus idempotency and recovery drills."""
