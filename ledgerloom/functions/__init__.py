"""Column-expression builders: every function returns a native Spark Column."""
