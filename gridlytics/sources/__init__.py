"""Readers and writers: reading exports, the reading topic and the point store."""
