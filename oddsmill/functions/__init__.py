"""Column expressions shared by the operators and reports. All of them run inside the JVM."""
