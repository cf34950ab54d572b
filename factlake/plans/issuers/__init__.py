"""Entity resolution for issuers, based on shared tickers, succession and name similarity."""
