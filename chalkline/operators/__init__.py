"""DataFrame-to-DataFrame operators: staging, rules and warehouse models."""
