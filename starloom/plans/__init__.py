"""The employee warehouse model and the jobs built on it."""
