"""Shared Spark runtime utilities: session setup, scratch storage, parallelism and Arrow array helpers."""
