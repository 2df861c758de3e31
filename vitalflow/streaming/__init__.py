"""Structured Streaming: continuous loading of landing archives and daily refreshes."""
