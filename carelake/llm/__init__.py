"""Preparation of text corpora for training: deduplication, filtering, search, mixing and archive records."""
