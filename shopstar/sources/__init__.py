"""Readers and writers: source tables, landed files, snapshots, Feather, zip archives, REST pages and JDBC tables."""
