"""Business rules that transform bronze rows into silver rows. This package performs no writes."""
