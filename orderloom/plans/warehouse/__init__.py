"""Jobs that load, validate and publish the warehouse tables used for reporting."""
