"""Operational metrics and analytics over the service logs."""
