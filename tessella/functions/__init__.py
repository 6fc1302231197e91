"""Column expressions shared by the workloads; all evaluate inside the JVM."""
