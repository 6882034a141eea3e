"""Bronze layer: all exported records, stored as raw strings with batch metadata."""
