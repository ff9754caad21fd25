"""Readers and writers for input tables, landing files and output tables."""
