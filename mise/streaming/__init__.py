"""Structured Streaming versions of the chat ingestion, matching and rating jobs."""
