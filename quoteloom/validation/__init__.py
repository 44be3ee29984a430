"""Validation of raw payloads and their mapping to the unified coin schema."""
