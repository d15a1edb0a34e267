"""Plans for retail invoice lines."""
