"""Jobs: the operators composed over the warehouse's input tables."""
