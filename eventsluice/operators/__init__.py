"""DataFrame transforms and batch jobs that parse and validate messages, and load and repair tables."""
