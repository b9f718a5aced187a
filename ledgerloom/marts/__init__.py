"""Staging models, the three customer marts and the reports built on them."""
