"""Change detection between exports, and incrementally maintained tables."""
