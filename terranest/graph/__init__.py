"""The hierarchy and its roads as a property graph of vertex and edge tables, with queries over it."""
