"""Preparation of training data for language models: sharding, packing, chat formatting,
tokenisation, vector search, web archives, near-duplicates, quality, toxicity and language-model scores."""
