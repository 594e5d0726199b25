"""Column expressions shared by the jobs: text, dates and exact money."""
