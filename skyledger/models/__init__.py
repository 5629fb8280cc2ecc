"""Models trained on the report archive and the staging table."""

# Random seed shared by all models so that training is reproducible.
SEED = 7
