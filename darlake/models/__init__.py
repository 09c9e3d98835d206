"""Training, comparison, persistence and scoring of price models built on MLlib."""
