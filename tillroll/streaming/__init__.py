"""Invoice-feed processing: restartable upserts and Structured Streaming jobs."""
