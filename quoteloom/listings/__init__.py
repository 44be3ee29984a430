"""Paginated listings and dashboard views."""
