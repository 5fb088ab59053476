"""plans of the stockroom library."""
