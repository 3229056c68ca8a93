"""End-to-end plans: the hourly grid, ingestion of landed reports, and analyses over the series."""
