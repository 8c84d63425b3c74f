"""Raw response tables (sources) and the append-only catalogue store (sink)."""
