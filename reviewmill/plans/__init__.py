"""Batch jobs that load source files through staging and the star schema into data marts."""
