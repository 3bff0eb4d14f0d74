"""Domain-agnostic distributed operators: spatial joins, ranking and graph search."""
