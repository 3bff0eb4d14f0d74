"""Incremental map updates from a change feed, avoiding a full re-import."""
