"""Readers and writers: extract tables, framed text exports, stored tables."""
