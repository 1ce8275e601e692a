"""Structured Streaming jobs: question intents per hour, streamed answers, profile snapshot."""
