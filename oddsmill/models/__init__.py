"""Event prediction models. Each model trains on events before a cutoff and scores the rest.

Training uses only exact, order-independent sums, so results are deterministic regardless of
partitioning.
"""
