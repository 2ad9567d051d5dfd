"""Exact substring deduplication using a distributed merge sort of suffixes. The entry point is ``repeats``."""
