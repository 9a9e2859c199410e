"""KPIs, charts and filters for the sales dashboard, computed from the cleaned orders."""
