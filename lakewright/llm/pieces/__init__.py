"""SentencePiece encoding and decoding with a unigram model. The entry point is ``unigram``."""
