"""Market basket analysis and product recommendations."""
