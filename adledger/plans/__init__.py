"""plans of adledger."""
