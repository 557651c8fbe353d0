"""DataFrame transformations that work with arbitrary key and measure columns."""
