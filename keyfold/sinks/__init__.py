"""Keyed tables: create, upsert, read and compact."""
