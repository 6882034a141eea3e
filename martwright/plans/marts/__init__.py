"""The six data marts used by dashboards."""
