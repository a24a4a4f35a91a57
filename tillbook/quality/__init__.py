"""Data quality checks, and audits of rebuilt reports against their legacy versions."""
