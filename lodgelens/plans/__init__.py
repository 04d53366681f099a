"""Composite jobs: enrichment, the market run, dashboards, chart export and reports."""
