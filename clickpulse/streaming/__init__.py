"""Structured Streaming forms of the analytics and the long-running jobs built on them."""
