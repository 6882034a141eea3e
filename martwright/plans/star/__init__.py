"""Star schema with six dimension tables and two fact tables."""
