"""Jobs and reports composed from the operators, taking table folders as arguments."""
