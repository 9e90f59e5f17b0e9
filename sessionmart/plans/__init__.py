"""Multi-step batch jobs built from the operators: mart refresh and batch audit."""
