"""functions of the stockroom library."""
