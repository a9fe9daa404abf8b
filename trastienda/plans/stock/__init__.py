"""Stock ledger reports: balances, shortages and cost of goods."""
