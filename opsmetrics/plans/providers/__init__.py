"""Provider identity resolution across systems, and practice attribution."""
