"""functions of eventlens."""
