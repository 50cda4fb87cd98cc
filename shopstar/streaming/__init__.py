"""Continuously maintained summaries over table streams, with checkpointed state and an upsert sink."""
