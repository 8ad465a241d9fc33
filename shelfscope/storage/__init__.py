"""Storage layer: shared scratch space, atomic publishing and incrementally maintained tables."""
