"""Readers: decoded landing tables, workbooks, ledger and fact history."""
