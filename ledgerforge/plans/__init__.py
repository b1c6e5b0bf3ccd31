"""Multi-step jobs with durable state: run logs, per-batch Silver loads and the warehouse run."""
