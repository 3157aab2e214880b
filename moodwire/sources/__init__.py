"""Readers and writers for input tables, CSV corpora, message topics and output tables."""
