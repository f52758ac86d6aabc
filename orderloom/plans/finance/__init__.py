"""Quotas, commissions and customer profitability."""
