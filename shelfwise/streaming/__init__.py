"""Run-by-run feeds on Structured Streaming."""
