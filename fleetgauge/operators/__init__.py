"""Generic relational operators with no server- or index-specific logic."""
