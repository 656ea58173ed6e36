"""Spark jobs for five domains: flight delays, loans, payroll, rental revenue and job offers."""

__version__ = "0.1.0"
