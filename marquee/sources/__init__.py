"""Readers and writers: delimited files, JSON, stored collections and the rating topic."""
