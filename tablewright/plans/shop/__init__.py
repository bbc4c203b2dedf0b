"""Shop pipelines: fraud loss from orders on invalid cards, its history and incremental loads."""
