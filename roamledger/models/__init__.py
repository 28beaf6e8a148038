"""Business logic as DataFrame transformations. Persistence is handled elsewhere."""
