"""Preparation of language-model training data: tokens, duplicates, languages,
quality, licences, source mixing, web archives, vector search and packing."""
