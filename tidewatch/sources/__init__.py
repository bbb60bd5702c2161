"""Readers, parsers and sinks for tracks, imagery and event files."""
