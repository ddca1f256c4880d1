"""Structured Streaming jobs: feed ingest, feed health, live bars, live features and decisions."""
from tidemark.streaming.health import feed_health
from tidemark.streaming.live import stream_features, stream_signals

__all__ = ["feed_health", "stream_features", "stream_signals"]
