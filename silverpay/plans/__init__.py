"""Entry points that work on the whole layer: build, refresh, reload, rebuild and inspect."""
