"""Native column expressions that run in the JVM and need no Python worker."""
