"""Readers and writers for tables, text folders, the keyed stores and the live index."""
