"""Jobs: multi-step builds that compose operators and write tables."""
