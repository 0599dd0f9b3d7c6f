"""Sales and data quality reports. Orders are aggregated before any window function is applied."""
