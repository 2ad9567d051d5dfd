"""Storage layer: file sinks, published and versioned tables, and intermediate tables on shared storage."""
