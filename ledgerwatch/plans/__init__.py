"""Monitoring runs, reports and what-if analyses composed from the operators."""
