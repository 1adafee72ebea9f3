"""sinks of adledger."""
