"""DataFrame transformations and summary statistics for any table with a flat schema."""
