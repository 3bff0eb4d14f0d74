"""Road processing: unit assignment, clipping at borders, aggregation and routing."""
