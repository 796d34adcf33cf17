"""Readers and writers: input tables, CSV and JSON uploads, stored datasets."""
