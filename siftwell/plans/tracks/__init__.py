"""Plans for shared tracks."""
