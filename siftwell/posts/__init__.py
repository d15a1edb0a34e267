"""Social posts: collection, cleaning, history, and reports on languages, tags and authors."""
