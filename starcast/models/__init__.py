"""Rating models: fitting, tuning, storing, scoring and evaluating them."""
