"""DataFrame -> DataFrame operators: ordering, cleaning, checks, features, reports."""
