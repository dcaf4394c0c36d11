"""Weather-based models of snow and ice requests: daily count regression and high-demand day classification."""
