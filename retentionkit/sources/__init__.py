"""Readers and writers: raw exports, published views and tables."""
