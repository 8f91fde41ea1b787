"""Column expressions, exact order statistics and prefix scans shared by the jobs."""
