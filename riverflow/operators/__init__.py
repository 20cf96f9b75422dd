"""DataFrame operators: setup joins, gridding, combination, masks, series windows, summaries."""
