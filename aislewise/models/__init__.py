"""Rating and ranking models. Each `fit_...` function returns a model with `transform(pairs)`."""
