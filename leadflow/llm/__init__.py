"""Corpus preprocessing for language model training: filtering, deduplication, tokenisation and sequence packing."""
