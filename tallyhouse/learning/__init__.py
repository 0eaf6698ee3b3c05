"""Models built on warehouse data. Predictions are made as of a cutoff so they can be backtested on later sales."""
