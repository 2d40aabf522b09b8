"""City risk clustering and per-cluster association rule mining."""
