"""Output sinks: the curated folder, CSV files, catalog tables and snapshot tables."""
