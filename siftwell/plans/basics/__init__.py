"""Plans that each apply one building block of the jobs to a whole feed."""
