"""Structured Streaming jobs that keep the bars, weather and feature tables
current as price quotes and decoded grid messages arrive."""
