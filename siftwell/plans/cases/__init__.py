"""Plans for epidemic case counts."""
