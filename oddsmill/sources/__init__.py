"""I/O for the feed, topics, stored tables and scratch space."""
