"""Models trained on the assessment roll, the captured details and the ledger."""
