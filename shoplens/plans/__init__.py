"""Models, reports, checks and jobs built from the operators."""
