"""Review moderation, order enrichment and log analytics for an online shop, built on PySpark."""
