"""I/O for match files, zip archives, stored tables, versioned output and scratch space."""
