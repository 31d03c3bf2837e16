"""Preparing text corpora for language-model training: filtering, duplicates, mixing, packing and sharding."""
