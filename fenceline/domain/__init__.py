"""Business rules shared by batch jobs, streams and queries."""
