"""Preparing text for training: scoring, filtering, deduplicating, packing and sharding documents."""
