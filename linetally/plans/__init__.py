"""Jobs and reports over the landing tables."""
