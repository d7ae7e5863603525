"""sources of eventlens."""
