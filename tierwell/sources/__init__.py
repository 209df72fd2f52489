"""Sources of monthly files: landing folders, combined extracts and the upload log."""
