"""Jobs composed from the operators, one per named query."""
