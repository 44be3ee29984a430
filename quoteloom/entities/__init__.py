"""Master entities: the canonical assets that coin records from each source resolve to."""
