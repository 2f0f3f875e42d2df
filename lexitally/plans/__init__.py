"""End-to-end batch jobs that chain sources and operators and write their results to storage."""
