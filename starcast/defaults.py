"""Default settings for the rating analysis."""

# Grouping keys for the rating effects, in fitting order.
EFFECT_KEYS = ("movie_id", "user_id", "week", "genres")

# Candidate regularization penalties for each effect. Ties go to the first candidate.
PENALTY_GRIDS = {
    "movie_id": (0, 0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5),
    "user_id": (0, 1, 2, 3, 4, 5, 6, 7),
    "week": (0, 3, 6, 7, 8, 9, 10, 15, 20),
    "genres": (0, 1, 2, 3, 4, 5),
}

# Regularization penalty for untuned models.
PENALTY = 3.0

# Predictions are clamped to this range, although actual ratings can be as low as 0.5.
RATING_BOUNDS = (1.0, 5.0)

HOLDOUT_FRACTION = 0.1

SEED = 1
