"""External data sources and table-level jobs: scans, raw files, archives, layers, compaction and SQL warehouses."""
