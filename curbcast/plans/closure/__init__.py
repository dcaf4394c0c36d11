"""Models that predict at submission time whether a request will stay open for more than seven days."""
