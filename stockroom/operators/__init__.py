"""operators of the stockroom library."""
