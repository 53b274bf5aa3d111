"""Readers and writers for the source database, bronze snapshots, plain tables and keyed tables."""
