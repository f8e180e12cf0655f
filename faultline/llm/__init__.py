"""Preparing text corpora for training language models: deduplication, filtering, tokenizing, packing."""
