"""Machine learning models. Per-vendor and per-product parameters are stored in tables, so they need not fit in memory."""
