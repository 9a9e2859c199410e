"""Readers and writers for input tables, archives, landing files and the warehouse."""
