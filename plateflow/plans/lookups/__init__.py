"""Simple lookup queries, each using a single building block of the library."""
