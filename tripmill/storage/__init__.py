"""Storage for data and run reports: table folders, SQL databases and checkpoints."""
