"""Continuous activity ingest and the restartable file-by-file load."""
