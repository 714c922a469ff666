"""DataFrame-to-DataFrame operators: feed parsing, country codes, currency,
series arithmetic, dashboard views and reports."""
