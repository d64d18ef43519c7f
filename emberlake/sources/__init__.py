"""Readers and writers: declared schemas, CSV, run logs, versioned tables and batch stores."""
