"""Column expressions that take column names or SQL strings and run entirely in the JVM."""
