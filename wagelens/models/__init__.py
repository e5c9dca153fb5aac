"""Models that are fitted with grouped aggregates, stored as tables and applied with joins."""
