"""Structured Streaming jobs: hourly scan volume, de-duplicated rescans, validation
alerts, rescans merged into the current catalogue, and audio files ingested as
they land."""
