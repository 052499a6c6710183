"""DataFrame -> DataFrame building blocks for recommendation experiments."""
