"""Readers for stored tables and for the landed polls of the market, CSV and news feeds."""
