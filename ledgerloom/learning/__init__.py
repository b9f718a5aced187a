"""Spark ML counterparts of the rule-based marts."""
