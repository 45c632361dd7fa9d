"""Scans, landing and extract jobs, schema checks and the versioned table store."""
