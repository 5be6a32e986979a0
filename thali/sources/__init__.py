"""Readers and writers for the raw export tables and the stored star."""
