"""Sales reports by period, geography, product and sales rep."""
