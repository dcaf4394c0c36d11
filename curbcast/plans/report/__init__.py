"""The full analysis pipeline and its outputs: metrics, best models, totals and the results document."""
