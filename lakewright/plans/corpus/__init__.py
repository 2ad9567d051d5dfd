"""Jobs that prepare text for language models and evaluate their output."""
