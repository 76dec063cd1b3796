"""DataFrame-to-DataFrame building blocks: validation, routing, landing, defects and reports."""
