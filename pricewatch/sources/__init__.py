"""Table sources and sinks: declared schemas, readers, versioned tables and work folders."""
