"""DataFrame operators: price history, dashboards, search, offers, accounts, watchlists."""
