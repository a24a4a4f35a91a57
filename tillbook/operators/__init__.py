"""Generic DataFrame operators shared across jobs, with no payments-specific logic."""
