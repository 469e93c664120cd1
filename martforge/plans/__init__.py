"""Query plans: the warehouse model over a folder of landed feeds, the
business reports, analytics, payment and stock reports, profiling, learned
jobs and the batch load."""
