"""Reports on the stored sales."""
