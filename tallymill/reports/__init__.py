"""Analytical reports. Each returns a DataFrame without publishing any tables."""
