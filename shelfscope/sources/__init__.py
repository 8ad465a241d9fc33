"""Readers for input tables, upload directories, their file formats, and the lookup service."""
