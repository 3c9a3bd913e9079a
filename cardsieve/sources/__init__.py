"""Readers and writers for input tables, files, stored models and job output tables."""
