"""Column expressions shared by the jobs: time text, durations and rounding."""
