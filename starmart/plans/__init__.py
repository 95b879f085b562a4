"""Models, checks, diagnostics and reports, composed from the operators."""
