"""Column expressions. All of them are made of built-in functions and run inside the JVM."""
