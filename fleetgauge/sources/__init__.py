"""Export readers and result storage."""
