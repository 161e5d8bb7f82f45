"""Column expressions shared by the jobs. All are built-in Spark functions, so they run in the JVM under codegen."""
