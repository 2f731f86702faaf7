"""Readers and writers for input tables, LIBSVM files, block-partitioned matrices and models."""
