"""Reusable DataFrame transformations: type coercion, validation, enrichment and KPIs."""
