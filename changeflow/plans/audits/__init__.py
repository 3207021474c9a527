"""Change feed validation, replica reconciliation and audit trails."""
