"""streaming of adledger."""
