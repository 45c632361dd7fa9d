"""Structured Streaming forms of the daily load, the monthly KPIs and customer history."""
