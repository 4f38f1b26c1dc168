"""Reports over the search log: audience, keywords, categories, catalogue, pipeline health and sketches."""
