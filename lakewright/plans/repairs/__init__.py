"""Jobs that build features and models from repair tickets and the hardware catalog."""
