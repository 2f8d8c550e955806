"""Structured Streaming job execution and stateful micro-batch operators."""
