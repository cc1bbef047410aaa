"""The general ledger, its monthly balances and the budget report."""
