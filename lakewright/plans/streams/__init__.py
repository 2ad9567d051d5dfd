"""Jobs that read tables as streams."""
