"""Incremental (Structured Streaming) versions of the MELD, SIRS and first-day value jobs."""
