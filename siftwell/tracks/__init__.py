"""Analytics for shared music track links: catalog, mentions, charts, audiences and preferences."""
