"""Jobs over the raw layer: staging models, loads, reports, merges, quarantines, dashboard extracts and flows."""
