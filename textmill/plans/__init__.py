"""End-to-end batch jobs on a document store. Each is safe to interrupt at any point and rerun."""
