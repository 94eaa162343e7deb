"""Leads for fraud investigators: suspects, borrowing patterns and customer networks."""
