"""Statistical models on top of the star schema, fitted with Spark ML or plain aggregates."""
