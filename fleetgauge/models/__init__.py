"""MLlib models trained on fleet-wide data."""
