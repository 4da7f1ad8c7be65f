"""Portfolio analysis of vacancy costs, sales opportunities and removal savings."""
