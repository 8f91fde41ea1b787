"""DataFrame-to-DataFrame steps: cleaning, labels, features, checks, reports and models."""
