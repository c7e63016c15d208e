"""Readers and writers. Writers never delete or overwrite existing data."""
