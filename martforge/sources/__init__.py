"""Feed definitions, readers for landed raw tables and CSV folders, and the
table writers (snapshot, partitioned, staged, append-only logs)."""
