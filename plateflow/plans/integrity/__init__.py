"""Read-only data quality checks for stored tables, insert payloads and feed delivery."""
