"""Business reports built from the summary table and from trip-level data."""
