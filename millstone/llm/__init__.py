"""Operators for building language-model training data: filter, deduplicate, scan, mix and pack
a corpus of documents, score it with language models, and search its embeddings."""
