"""operators of adledger."""
