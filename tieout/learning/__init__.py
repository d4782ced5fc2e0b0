"""Learning match criteria from labeled name pairs and from unlabeled data."""
