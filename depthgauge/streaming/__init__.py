"""Structured Streaming jobs: live coverage QC while a run is still writing files."""
