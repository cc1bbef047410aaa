"""End-to-end jobs for a scheduler to run: stage the sources, build the reports and audit them."""
