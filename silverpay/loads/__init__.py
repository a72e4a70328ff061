"""One load job per silver table. Each is idempotent and safe to rerun after an interruption."""
