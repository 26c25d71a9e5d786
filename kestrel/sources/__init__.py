"""Readers for line feeds, broker records, growing files and sequences."""
