"""Test helpers: generated tables, row-by-row reference implementations of the jobs, and result comparison."""
