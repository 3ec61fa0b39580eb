"""DataFrame operators of the daily outreach jobs."""
