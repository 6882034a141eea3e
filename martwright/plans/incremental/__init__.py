"""Incremental batch jobs: merges, repairs and change history."""
