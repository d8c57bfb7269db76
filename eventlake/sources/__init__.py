"""Readers and writers for source file formats."""
