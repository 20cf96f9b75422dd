"""Readers: raw logger lines, setup, flags, weather-site exports and published products."""
