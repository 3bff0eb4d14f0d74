"""Models trained on map data and confirmed requests. Each holds out 20% of its labels as a test set."""
