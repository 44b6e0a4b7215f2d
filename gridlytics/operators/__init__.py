"""DataFrame -> DataFrame operators: profiles, windows, sketches, models."""
