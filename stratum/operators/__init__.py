"""Generic table operators: latest row per key, global ranks, history, checks and layout."""
