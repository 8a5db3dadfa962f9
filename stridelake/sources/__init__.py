"""Readers and writers for input tables, landed payloads, topics and job output tables."""
