"""Preparing text corpora for language-model training: detection, deduplication, search, mixing, packing."""
