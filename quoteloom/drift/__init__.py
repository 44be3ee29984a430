"""Schema drift: differences between incoming fields and each source's registered schema."""
