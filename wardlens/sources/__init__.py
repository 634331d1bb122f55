"""Read input tables and save results so that jobs can resume."""
