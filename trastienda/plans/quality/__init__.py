"""Data quality checks: constraint validation, reconciliation and duplicate detection."""
