"""The marketplace's tables and the batch jobs that build, validate and report on them."""
