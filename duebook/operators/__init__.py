"""Generic, skew-resistant DataFrame operators with no receivables-specific logic."""
