"""Column expressions shared by the jobs: money, text and calendar helpers."""
