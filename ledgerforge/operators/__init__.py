"""DataFrame -> DataFrame operators of the transaction flow, the ledger and the warehouse."""
