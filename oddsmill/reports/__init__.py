"""Reports over the stored tables. ``as_of`` replaces the current time for reproducible results."""
