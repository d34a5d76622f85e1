"""Preparation of text corpora for training language models: archives, filters,
deduplication, labelling, mixing, vector search and tokenization, all as Spark jobs."""
