"""Data quality assertions, monitoring and audits."""
