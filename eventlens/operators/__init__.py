"""operators of eventlens."""
