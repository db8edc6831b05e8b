"""Preparing text corpora for language-model training: filtering, deduplication, formatting, mixing, sharding."""
