"""sources of adledger."""
