"""The daily brand and store reports, their exports and the dashboard data."""
