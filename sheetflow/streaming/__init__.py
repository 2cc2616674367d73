"""Structured Streaming jobs: standings and detail kept current while placements arrive."""
