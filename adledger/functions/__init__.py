"""functions of adledger."""
