"""Incremental loading of new deliveries and corrections into stored results. Every load is atomic and idempotent."""
