"""Analytical reports that supplement the marts, using each cleaned order's own price and cost."""
