"""Streaming jobs that consume live topics and resume from checkpoints."""
