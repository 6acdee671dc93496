"""Sources: table snapshots, landing files and lines, and message-topic records."""
