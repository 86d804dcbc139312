"""Column expressions shared by the operators; all stay inside Spark's codegen."""
