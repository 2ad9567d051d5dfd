"""Jobs that search, compress and evaluate the embeddings and scores of a sequence model."""
