"""Streaming forms of the jobs: one clean stream, several checkpointed outputs."""
