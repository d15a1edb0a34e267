"""Plans for social media posts."""
