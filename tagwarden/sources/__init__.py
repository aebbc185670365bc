"""Data sources and sinks: input directories, stored tables and temporary storage."""
