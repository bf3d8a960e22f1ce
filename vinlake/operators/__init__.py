"""Composable DataFrame operators: gates, deduplication, merges, lookups,
schema evolution and run-log state."""
