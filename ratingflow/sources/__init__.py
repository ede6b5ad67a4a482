"""Readers and writers: raw line tables, flattened rating text and the model store."""
