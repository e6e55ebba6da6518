"""Multi-step jobs that persist their output. Each is safe to rerun after an interruption at any point."""
