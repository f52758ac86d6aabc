"""Order book jobs: open orders, aging, change tracking and shipping lead times."""
