"""I/O for CSV exports, warehouse directories and shared scratch space."""
