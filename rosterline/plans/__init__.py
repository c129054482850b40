"""Staging, key recipes, the nine table builders, audits, reports and the
whole load."""
