"""Rating constants and defaults shared across jobs."""

from datetime import UTC, datetime

MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_SPAN = MAX_RATING - MIN_RATING

# Fallback prediction for unknown users.
DEFAULT_RATING = 3.0
# Minimum rating that counts as positive feedback for the sequence and neural models.
LIKED_RATING = 3.5
# Minimum rating for a movie to seed content recommendations and count as relevant in evaluations.
RELEVANT_RATING = 4.0

LIST_LENGTH = 10
SEED = 42

# Default timestamps, fixed for reproducibility. Each can be overridden by the Spark setting named in its comment.
# Reference time that jobs treat as "now" (spark.reelwright.asOf).
AS_OF = datetime(2025, 1, 1, tzinfo=UTC)
# Deployed models' scoring cutoff: earlier ratings are history, later ones are test data (spark.reelwright.scoredAt).
SCORED_AT = datetime(2024, 1, 1, tzinfo=UTC)
# Start of the window of recent ratings used for drift detection (spark.reelwright.recentFrom).
RECENT_FROM = datetime(2024, 7, 1, tzinfo=UTC)

# The deployed models, in order of preference.
DEPLOYED_MODELS = ("collab", "content", "neural")
