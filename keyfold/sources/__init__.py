"""Reading change logs, starting offsets and recorded micro-batches."""
