"""Intermediate results and job outputs, on storage shared by all executors."""
