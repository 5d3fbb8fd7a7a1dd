"""DataFrame-to-DataFrame operators, one module per data domain."""
