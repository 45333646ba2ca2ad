"""Structured Streaming: the scoring stream and the stateful invoice streams."""
