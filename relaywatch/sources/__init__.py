"""Table loaders with declared schemas, and file/table round trips."""
