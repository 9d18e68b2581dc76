"""Readers and writers: alert exports, the catalog snapshot, report answers, CSV and layer files."""
