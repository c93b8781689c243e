"""Readers and writers: input tables, feed documents, landing files and stored tables."""
