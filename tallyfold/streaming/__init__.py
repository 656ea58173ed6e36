"""Structured Streaming jobs over incoming files of flights, API responses and result pages."""
