"""Table scans, writers and the call-record loaders."""
