"""Readers for input tables, and parsers for text files from card schemes and internal teams."""
