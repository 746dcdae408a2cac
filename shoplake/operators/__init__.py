"""Models, reports, quality checks and fault injection as DataFrame functions."""
