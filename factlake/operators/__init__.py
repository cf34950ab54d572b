"""Generic, skew-resistant DataFrame operators with no filing-specific logic."""
