"""Building, storing and maintaining the star schema."""
