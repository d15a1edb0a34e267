"""Plans that replay the archive through a streaming job."""
