"""Corpus preparation for language-model training: identification, cleaning, deduplication, packing."""
