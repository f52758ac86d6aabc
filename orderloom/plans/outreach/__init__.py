"""Outbound sales: contact targeting and outreach performance."""
