"""Data-quality rules, batch row-count checks and audits."""
