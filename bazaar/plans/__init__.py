"""Jobs that read table files from a folder and run an analysis."""
