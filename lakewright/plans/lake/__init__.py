"""Jobs that process raw files: listings, CSV drops, JSON documents, archives and extracts."""
