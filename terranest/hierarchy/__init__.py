"""Build the seven-level hierarchy from raw boundaries, and validate and profile a stored hierarchy."""
