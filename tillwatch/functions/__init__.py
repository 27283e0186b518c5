"""Column expressions. They never start a job, and work on batch and streaming input alike."""
