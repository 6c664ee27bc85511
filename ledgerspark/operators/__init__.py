"""DataFrame-to-DataFrame operators, all keyed by ``user_id``."""
