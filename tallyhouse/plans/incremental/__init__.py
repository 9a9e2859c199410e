"""Incremental table updates from numbered loads, without full rebuilds."""
