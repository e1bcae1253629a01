"""Readers: tables with explicit schemas, change topics and their stored offsets."""
