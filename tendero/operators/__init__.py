"""DataFrame-to-DataFrame operators over landed retail data."""
