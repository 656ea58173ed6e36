"""Flight delay pipeline: ingest API responses, build typed tables, and run reports and analyses."""
