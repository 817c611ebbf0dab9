"""Readers and writers: input tables, export files, output tables and model bundles."""
