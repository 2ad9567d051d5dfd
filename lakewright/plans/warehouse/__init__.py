"""Jobs that maintain history tables and publish them to a warehouse."""
