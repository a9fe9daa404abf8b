"""Readers and writers. All file and database I/O is confined to this package."""
