"""Storage for job output: atomically updated tables and small documents."""
