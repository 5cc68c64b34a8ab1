"""Readers and writers for histories, labels, matrices and published outputs."""
