"""Extract schemas, extract readers and the layered table store."""
