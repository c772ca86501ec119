"""Column expressions shared by the jobs: seeded draws, ids and value formatting."""
