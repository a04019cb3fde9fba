"""Column expressions that use only built-in Spark functions and run entirely in the JVM."""
