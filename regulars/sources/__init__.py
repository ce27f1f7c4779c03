"""Input table readers, output storage, and scratch directories on shared storage."""
