"""Extraction of features (boundaries, places, roads) from OSM elements (nodes, ways, relations)."""
