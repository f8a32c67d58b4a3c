"""Machine learning models that support reconciliation."""
