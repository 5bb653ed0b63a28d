"""Readers and writers for input tables, text exports, snapshots, scratch and published tables."""
