"""Generic DataFrame operators that Spark lacks, or whose built-in version sends a hot key to a single task."""
