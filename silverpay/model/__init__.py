"""Silver table definitions and their static code lists."""
