"""Models trained on the citation graph. Features and predictions are computed in Spark."""
