"""Column expressions shared by the transforms. All run inside the JVM."""
