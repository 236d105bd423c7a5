"""Readers and writers: tables, topics, landing folders, snapshots and served outputs."""
