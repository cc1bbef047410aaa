"""Models trained on the ledger. Training is count-based, so it is scalable and deterministic."""
