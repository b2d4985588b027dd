"""Operators over paper tables: enrichment, monthly metrics, term counts and trend statistics."""
