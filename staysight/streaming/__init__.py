"""Incremental maintenance: keyed current tables merged batch by batch, and
Structured Streaming queries that drive them from change feeds."""
