"""The end-to-end ingestion plan: from landed polls to committed tables."""
