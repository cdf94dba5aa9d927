"""Models trained on the platform's historical data to triage incidents and forecast traffic."""
