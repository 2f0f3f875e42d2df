"""Structured Streaming jobs over watched folders. Each job resumes from its checkpoint."""
