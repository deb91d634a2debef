"""Structured Streaming jobs. Each resumes from its checkpoint and handles micro-batch replays idempotently."""
