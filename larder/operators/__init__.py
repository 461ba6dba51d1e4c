"""DataFrame operators: checks, profiles, merges, orphan keys, repeats, quarantine routing and relational blocks."""
