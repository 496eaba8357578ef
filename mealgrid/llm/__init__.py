"""Preparing training text: filtering, deduplication, mixing, sharding and encoding."""
