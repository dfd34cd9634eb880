"""Health and data quality reports for pages, sheets, feeds and stored figures."""
