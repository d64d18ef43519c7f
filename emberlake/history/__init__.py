"""Reports on how incidents changed as batches were merged into Bronze."""
