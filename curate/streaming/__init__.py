"""Structured Streaming jobs. Each job checkpoints its progress and resumes from the checkpoint on restart."""
