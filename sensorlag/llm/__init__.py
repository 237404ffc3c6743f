"""Preparation of language-model training data: ten operators over documents, pages,
embeddings and conversations, each a Spark job that keeps no unbounded group in one task."""
