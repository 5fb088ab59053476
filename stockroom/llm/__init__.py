"""Preparing text and web pages as training data, one operator per module."""
