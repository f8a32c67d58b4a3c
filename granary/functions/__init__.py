"""Column expression helpers, evaluated entirely in the JVM."""
