"""Readers and writers: intake documents, policy CSV versions, layer tables, review zones."""
