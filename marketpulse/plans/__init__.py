"""End-to-end jobs over a warehouse folder."""
