"""Composed load plans: one batch of reports, and the incremental load."""
