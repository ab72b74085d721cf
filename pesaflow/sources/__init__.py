"""Readers with declared schemas, and sinks for marts, appends and upserts."""
