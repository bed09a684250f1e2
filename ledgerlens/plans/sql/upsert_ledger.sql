SELECT * FROM current_ledger
