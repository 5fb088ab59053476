"""streaming of the stockroom library."""
