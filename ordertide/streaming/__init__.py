"""Structured Streaming jobs: the two ingest paths, resumes and live reports."""
