"""Readers and writers: archive tables, incoming JSON lines, session files, synthetic input."""
