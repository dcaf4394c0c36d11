"""Profile communities by request mix and volume, and cluster them on those profiles."""
