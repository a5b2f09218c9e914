"""Reading the raw inputs and writing or reading back the pipeline's tables."""
