"""Load plans: the jobs that build a persisted warehouse and keep it up to date."""
