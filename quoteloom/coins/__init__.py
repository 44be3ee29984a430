"""The coins table and its update log: upserts, history and prices."""
