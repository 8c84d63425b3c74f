"""Jobs as DataFrame plans: load, reports, search, analytics, quality, graph, models."""
