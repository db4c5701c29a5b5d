"""Analyses of sales, stock and upload quality that go beyond the daily reports."""
