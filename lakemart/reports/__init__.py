"""Reports on scores, attendance, cities and schools."""
