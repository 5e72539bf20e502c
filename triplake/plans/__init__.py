"""Jobs composed from the operators: landing, the stored pipeline and the named queries."""
