"""Load, revise, validate and analyse epidemic case counts by location and date."""
