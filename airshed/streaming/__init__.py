"""Streaming and incremental versions of the roll-up and upsert jobs."""
