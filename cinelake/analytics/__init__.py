"""Reports over the warehouse tables: movies, people, reviews and the co-star network."""
