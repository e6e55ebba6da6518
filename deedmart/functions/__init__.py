"""Column expressions shared by the jobs. All use Spark's built-in functions and run in the JVM."""
