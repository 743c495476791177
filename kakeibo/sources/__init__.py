"""Readers and writers: input tables, ledger, memory files, workbooks, reports."""
