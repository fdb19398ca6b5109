"""Batch and live jobs over a folder of raw input tables, one function per result."""
