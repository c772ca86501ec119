"""The project's jobs, each a DataFrame plan over the raw or store tables."""
