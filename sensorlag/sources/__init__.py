"""Readers for the delivered tables and decoders for archived files."""
