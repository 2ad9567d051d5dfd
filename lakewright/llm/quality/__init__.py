"""A byte-level text quality classifier. The entry point is ``classifier``."""
