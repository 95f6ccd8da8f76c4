"""Readers: export lines, attribute catalogues and plain text files."""
