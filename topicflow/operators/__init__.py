"""DataFrame operators: decoding, range lookups, ordered scans, intervals and graphs."""
