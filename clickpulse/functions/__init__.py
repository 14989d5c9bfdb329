"""Column expressions: the event codec, message templates and window arithmetic."""
