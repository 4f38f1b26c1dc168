"""Models trained on the search log. Features are built from aggregates, and training is distributed."""
