"""Customer analytics: activity, order frequency, spend and churn."""
