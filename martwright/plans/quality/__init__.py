"""Data quality reports on invalid rows, their failure reasons, and anomalies in valid rows."""
