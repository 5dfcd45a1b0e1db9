"""Readers and writers: declared schemas, CSV and JSON files, landing directories and stored tables."""
