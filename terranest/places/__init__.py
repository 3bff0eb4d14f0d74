"""Link places to units and roads, and use them as a fallback where boundaries are missing."""
