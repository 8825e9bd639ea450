"""Readers and writers: staged tables, JSON Lines dumps, delimited maps, snapshots."""
