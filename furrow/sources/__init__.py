"""Sources: landing tables of text lines parsed into typed tables with quarantine."""
