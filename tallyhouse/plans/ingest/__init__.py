"""Ingest downloaded archives into the typed raw table and quarantine invalid input."""
