"""Readers for input tables, and writers for files and stored tables."""
