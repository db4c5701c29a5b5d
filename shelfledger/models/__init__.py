"""Demand, stock-out, brand and store models trained on the fact tables."""
