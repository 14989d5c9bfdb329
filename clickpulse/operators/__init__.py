"""DataFrame -> DataFrame analytics: decoding, counts, windows, sessions, timers, lateness."""
