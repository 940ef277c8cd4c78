"""DataFrame operators: cleaning, linkage, extraction, credits, signals,
profiling, features, models, evaluation and scoring."""
