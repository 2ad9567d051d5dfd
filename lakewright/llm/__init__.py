"""Operators that prepare text, vectors, web crawls and conversations for language model training.

Nothing else in the library depends on this package. ``llm.jobs`` applies the operators to the
tables in a data directory.
"""
