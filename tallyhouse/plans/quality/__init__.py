"""Data quality checks for the warehouse layers, and audits for diagnosing failures."""
